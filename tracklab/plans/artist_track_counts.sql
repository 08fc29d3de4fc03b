-- Top 20 artists by distinct tracks, then rows, then name.
WITH per AS (
  SELECT artist_name, count(DISTINCT track_id) AS n_tracks, count(*) AS n_rows
  FROM track_rows WHERE artist_name IS NOT NULL AND artist_name <> ''
  GROUP BY artist_name
)
SELECT CAST(row_number() OVER (ORDER BY n_tracks DESC, n_rows DESC, artist_name) AS INTEGER) AS rank,
  artist_name, n_tracks, n_rows
FROM per ORDER BY rank LIMIT 20
