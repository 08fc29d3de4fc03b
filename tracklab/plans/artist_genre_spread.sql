-- Per artist: rows and distinct non-empty genres.
SELECT artist_name, count(*) AS n_rows, count(DISTINCT NULLIF(genre, '')) AS n_genres
FROM track_rows WHERE artist_name IS NOT NULL AND artist_name <> ''
GROUP BY artist_name
