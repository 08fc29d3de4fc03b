-- Missing, NaN and unparsable values of each feature before cleaning.
SELECT 'danceability' AS feature, count(*) AS n_rows,
  count(*) FILTER (WHERE (CASE WHEN regexp_full_match(NULLIF(danceability, ''), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(NULLIF(danceability, '') AS DOUBLE) WHEN NULLIF(danceability, '') = 'NaN' THEN CAST('NaN' AS DOUBLE) END) IS NULL) AS n_null,
  count(*) FILTER (WHERE isnan(CASE WHEN regexp_full_match(NULLIF(danceability, ''), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(NULLIF(danceability, '') AS DOUBLE) WHEN NULLIF(danceability, '') = 'NaN' THEN CAST('NaN' AS DOUBLE) END)) AS n_nan,
  count(*) FILTER (WHERE (CASE WHEN regexp_full_match(NULLIF(danceability, ''), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(NULLIF(danceability, '') AS DOUBLE) WHEN NULLIF(danceability, '') = 'NaN' THEN CAST('NaN' AS DOUBLE) END) IS NULL AND danceability <> '') AS n_unparsable
FROM track_rows
UNION ALL
SELECT 'energy' AS feature, count(*) AS n_rows,
  count(*) FILTER (WHERE (CASE WHEN regexp_full_match(NULLIF(energy, ''), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(NULLIF(energy, '') AS DOUBLE) WHEN NULLIF(energy, '') = 'NaN' THEN CAST('NaN' AS DOUBLE) END) IS NULL) AS n_null,
  count(*) FILTER (WHERE isnan(CASE WHEN regexp_full_match(NULLIF(energy, ''), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(NULLIF(energy, '') AS DOUBLE) WHEN NULLIF(energy, '') = 'NaN' THEN CAST('NaN' AS DOUBLE) END)) AS n_nan,
  count(*) FILTER (WHERE (CASE WHEN regexp_full_match(NULLIF(energy, ''), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(NULLIF(energy, '') AS DOUBLE) WHEN NULLIF(energy, '') = 'NaN' THEN CAST('NaN' AS DOUBLE) END) IS NULL AND energy <> '') AS n_unparsable
FROM track_rows
UNION ALL
SELECT 'loudness' AS feature, count(*) AS n_rows,
  count(*) FILTER (WHERE (CASE WHEN regexp_full_match(NULLIF(loudness, ''), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(NULLIF(loudness, '') AS DOUBLE) WHEN NULLIF(loudness, '') = 'NaN' THEN CAST('NaN' AS DOUBLE) END) IS NULL) AS n_null,
  count(*) FILTER (WHERE isnan(CASE WHEN regexp_full_match(NULLIF(loudness, ''), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(NULLIF(loudness, '') AS DOUBLE) WHEN NULLIF(loudness, '') = 'NaN' THEN CAST('NaN' AS DOUBLE) END)) AS n_nan,
  count(*) FILTER (WHERE (CASE WHEN regexp_full_match(NULLIF(loudness, ''), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(NULLIF(loudness, '') AS DOUBLE) WHEN NULLIF(loudness, '') = 'NaN' THEN CAST('NaN' AS DOUBLE) END) IS NULL AND loudness <> '') AS n_unparsable
FROM track_rows
UNION ALL
SELECT 'speechiness' AS feature, count(*) AS n_rows,
  count(*) FILTER (WHERE (CASE WHEN regexp_full_match(NULLIF(speechiness, ''), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(NULLIF(speechiness, '') AS DOUBLE) WHEN NULLIF(speechiness, '') = 'NaN' THEN CAST('NaN' AS DOUBLE) END) IS NULL) AS n_null,
  count(*) FILTER (WHERE isnan(CASE WHEN regexp_full_match(NULLIF(speechiness, ''), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(NULLIF(speechiness, '') AS DOUBLE) WHEN NULLIF(speechiness, '') = 'NaN' THEN CAST('NaN' AS DOUBLE) END)) AS n_nan,
  count(*) FILTER (WHERE (CASE WHEN regexp_full_match(NULLIF(speechiness, ''), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(NULLIF(speechiness, '') AS DOUBLE) WHEN NULLIF(speechiness, '') = 'NaN' THEN CAST('NaN' AS DOUBLE) END) IS NULL AND speechiness <> '') AS n_unparsable
FROM track_rows
UNION ALL
SELECT 'acousticness' AS feature, count(*) AS n_rows,
  count(*) FILTER (WHERE (CASE WHEN regexp_full_match(NULLIF(acousticness, ''), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(NULLIF(acousticness, '') AS DOUBLE) WHEN NULLIF(acousticness, '') = 'NaN' THEN CAST('NaN' AS DOUBLE) END) IS NULL) AS n_null,
  count(*) FILTER (WHERE isnan(CASE WHEN regexp_full_match(NULLIF(acousticness, ''), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(NULLIF(acousticness, '') AS DOUBLE) WHEN NULLIF(acousticness, '') = 'NaN' THEN CAST('NaN' AS DOUBLE) END)) AS n_nan,
  count(*) FILTER (WHERE (CASE WHEN regexp_full_match(NULLIF(acousticness, ''), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(NULLIF(acousticness, '') AS DOUBLE) WHEN NULLIF(acousticness, '') = 'NaN' THEN CAST('NaN' AS DOUBLE) END) IS NULL AND acousticness <> '') AS n_unparsable
FROM track_rows
UNION ALL
SELECT 'instrumentalness' AS feature, count(*) AS n_rows,
  count(*) FILTER (WHERE (CASE WHEN regexp_full_match(NULLIF(instrumentalness, ''), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(NULLIF(instrumentalness, '') AS DOUBLE) WHEN NULLIF(instrumentalness, '') = 'NaN' THEN CAST('NaN' AS DOUBLE) END) IS NULL) AS n_null,
  count(*) FILTER (WHERE isnan(CASE WHEN regexp_full_match(NULLIF(instrumentalness, ''), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(NULLIF(instrumentalness, '') AS DOUBLE) WHEN NULLIF(instrumentalness, '') = 'NaN' THEN CAST('NaN' AS DOUBLE) END)) AS n_nan,
  count(*) FILTER (WHERE (CASE WHEN regexp_full_match(NULLIF(instrumentalness, ''), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(NULLIF(instrumentalness, '') AS DOUBLE) WHEN NULLIF(instrumentalness, '') = 'NaN' THEN CAST('NaN' AS DOUBLE) END) IS NULL AND instrumentalness <> '') AS n_unparsable
FROM track_rows
UNION ALL
SELECT 'liveness' AS feature, count(*) AS n_rows,
  count(*) FILTER (WHERE (CASE WHEN regexp_full_match(NULLIF(liveness, ''), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(NULLIF(liveness, '') AS DOUBLE) WHEN NULLIF(liveness, '') = 'NaN' THEN CAST('NaN' AS DOUBLE) END) IS NULL) AS n_null,
  count(*) FILTER (WHERE isnan(CASE WHEN regexp_full_match(NULLIF(liveness, ''), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(NULLIF(liveness, '') AS DOUBLE) WHEN NULLIF(liveness, '') = 'NaN' THEN CAST('NaN' AS DOUBLE) END)) AS n_nan,
  count(*) FILTER (WHERE (CASE WHEN regexp_full_match(NULLIF(liveness, ''), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(NULLIF(liveness, '') AS DOUBLE) WHEN NULLIF(liveness, '') = 'NaN' THEN CAST('NaN' AS DOUBLE) END) IS NULL AND liveness <> '') AS n_unparsable
FROM track_rows
UNION ALL
SELECT 'valence' AS feature, count(*) AS n_rows,
  count(*) FILTER (WHERE (CASE WHEN regexp_full_match(NULLIF(valence, ''), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(NULLIF(valence, '') AS DOUBLE) WHEN NULLIF(valence, '') = 'NaN' THEN CAST('NaN' AS DOUBLE) END) IS NULL) AS n_null,
  count(*) FILTER (WHERE isnan(CASE WHEN regexp_full_match(NULLIF(valence, ''), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(NULLIF(valence, '') AS DOUBLE) WHEN NULLIF(valence, '') = 'NaN' THEN CAST('NaN' AS DOUBLE) END)) AS n_nan,
  count(*) FILTER (WHERE (CASE WHEN regexp_full_match(NULLIF(valence, ''), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(NULLIF(valence, '') AS DOUBLE) WHEN NULLIF(valence, '') = 'NaN' THEN CAST('NaN' AS DOUBLE) END) IS NULL AND valence <> '') AS n_unparsable
FROM track_rows
UNION ALL
SELECT 'tempo' AS feature, count(*) AS n_rows,
  count(*) FILTER (WHERE (CASE WHEN regexp_full_match(NULLIF(tempo, ''), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(NULLIF(tempo, '') AS DOUBLE) WHEN NULLIF(tempo, '') = 'NaN' THEN CAST('NaN' AS DOUBLE) END) IS NULL) AS n_null,
  count(*) FILTER (WHERE isnan(CASE WHEN regexp_full_match(NULLIF(tempo, ''), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(NULLIF(tempo, '') AS DOUBLE) WHEN NULLIF(tempo, '') = 'NaN' THEN CAST('NaN' AS DOUBLE) END)) AS n_nan,
  count(*) FILTER (WHERE (CASE WHEN regexp_full_match(NULLIF(tempo, ''), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(NULLIF(tempo, '') AS DOUBLE) WHEN NULLIF(tempo, '') = 'NaN' THEN CAST('NaN' AS DOUBLE) END) IS NULL AND tempo <> '') AS n_unparsable
FROM track_rows
