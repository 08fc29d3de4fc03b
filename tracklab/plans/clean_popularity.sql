-- Tracks whose popularity is a number (NaN kept).
WITH typed AS (
  SELECT
    CASE WHEN regexp_full_match(NULLIF(id, ''), '[+-]?[0-9]+') THEN TRY_CAST(NULLIF(id, '') AS INTEGER) END AS id,
    NULLIF(artist_name, '') AS artist_name,
    NULLIF(track_name, '') AS track_name,
    NULLIF(track_id, '') AS track_id,
    NULLIF(popularity, '') AS popularity,
    NULLIF(year, '') AS year,
    NULLIF(genre, '') AS genre,
    CASE WHEN regexp_full_match(NULLIF(danceability, ''), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(NULLIF(danceability, '') AS DOUBLE) WHEN NULLIF(danceability, '') = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS danceability,
    CASE WHEN regexp_full_match(NULLIF(energy, ''), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(NULLIF(energy, '') AS DOUBLE) WHEN NULLIF(energy, '') = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS energy,
    CASE WHEN regexp_full_match(NULLIF(key, ''), '[+-]?[0-9]+') THEN TRY_CAST(NULLIF(key, '') AS INTEGER) END AS key,
    CASE WHEN regexp_full_match(NULLIF(loudness, ''), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(NULLIF(loudness, '') AS DOUBLE) WHEN NULLIF(loudness, '') = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS loudness,
    CASE WHEN regexp_full_match(NULLIF(mode, ''), '[+-]?[0-9]+') THEN TRY_CAST(NULLIF(mode, '') AS INTEGER) END AS mode,
    CASE WHEN regexp_full_match(NULLIF(speechiness, ''), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(NULLIF(speechiness, '') AS DOUBLE) WHEN NULLIF(speechiness, '') = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS speechiness,
    CASE WHEN regexp_full_match(NULLIF(acousticness, ''), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(NULLIF(acousticness, '') AS DOUBLE) WHEN NULLIF(acousticness, '') = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS acousticness,
    CASE WHEN regexp_full_match(NULLIF(instrumentalness, ''), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(NULLIF(instrumentalness, '') AS DOUBLE) WHEN NULLIF(instrumentalness, '') = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS instrumentalness,
    CASE WHEN regexp_full_match(NULLIF(liveness, ''), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(NULLIF(liveness, '') AS DOUBLE) WHEN NULLIF(liveness, '') = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS liveness,
    CASE WHEN regexp_full_match(NULLIF(valence, ''), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(NULLIF(valence, '') AS DOUBLE) WHEN NULLIF(valence, '') = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS valence,
    CASE WHEN regexp_full_match(NULLIF(tempo, ''), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(NULLIF(tempo, '') AS DOUBLE) WHEN NULLIF(tempo, '') = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS tempo,
    CASE WHEN regexp_full_match(NULLIF(duration_ms, ''), '[+-]?[0-9]+') THEN TRY_CAST(NULLIF(duration_ms, '') AS INTEGER) END AS duration_ms,
    CASE WHEN regexp_full_match(NULLIF(time_signature, ''), '[+-]?[0-9]+') THEN TRY_CAST(NULLIF(time_signature, '') AS INTEGER) END AS time_signature
  FROM track_rows
),
clean AS (
  SELECT *, CASE WHEN regexp_full_match(trim(popularity, ' '), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(popularity, ' ') AS DOUBLE) WHEN trim(popularity, ' ') = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS popularity_numeric FROM typed
)
SELECT id, popularity_numeric FROM clean WHERE popularity_numeric IS NOT NULL
