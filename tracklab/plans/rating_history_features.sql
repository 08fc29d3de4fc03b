-- Each rating by a known user, with plays and mean ratings of its user and its track at earlier instants.
WITH events AS (SELECT DISTINCT event_id, user_id, track_id, played_at, rating, isfinite(rating) AS rated FROM listening_events)
SELECT event_id, user_id, track_id, rating, user_plays, user_mean_rating, track_plays, track_mean_rating
FROM (
  SELECT *,
    count(*) OVER by_user AS user_plays,
    avg(CASE WHEN rated THEN rating END) OVER by_user AS user_mean_rating,
    count(*) OVER by_track AS track_plays,
    avg(CASE WHEN rated THEN rating END) OVER by_track AS track_mean_rating
  FROM events
  WINDOW
    by_user AS (PARTITION BY user_id ORDER BY played_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
    by_track AS (PARTITION BY track_id ORDER BY played_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING))
WHERE user_id IS NOT NULL AND rated
