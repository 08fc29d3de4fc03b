SELECT user_id, track_id, rating, event_id, played_at AS rated_at
FROM (SELECT DISTINCT * FROM listening_events WHERE user_id IS NOT NULL AND isfinite(rating))
QUALIFY row_number() OVER (PARTITION BY user_id, track_id ORDER BY played_at DESC, event_id DESC) = 1
