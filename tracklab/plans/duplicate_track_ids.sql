-- Track ids listed more than once and their number of distinct versions.
SELECT track_id, count(*) AS n_rows,
  count(DISTINCT (artist_name, track_name, popularity, year, genre, danceability, energy, key, loudness, mode, speechiness, acousticness, instrumentalness, liveness, valence, tempo, duration_ms, time_signature)) AS n_variants
FROM track_rows GROUP BY track_id HAVING count(*) >= 2
