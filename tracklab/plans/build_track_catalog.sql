-- Spark's hash (Murmur3 x86_32, seed 42) of 22-character ASCII track ids, in
-- 32-bit steps: five 4-byte little-endian words, then each of the last two bytes.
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
),
clean_f AS (SELECT * FROM clean WHERE popularity_numeric IS NOT NULL),
means AS (
  SELECT
    avg(danceability) FILTER (WHERE danceability IS NOT NULL AND NOT isnan(danceability)) AS m_danceability,
    avg(energy) FILTER (WHERE energy IS NOT NULL AND NOT isnan(energy)) AS m_energy,
    avg(loudness) FILTER (WHERE loudness IS NOT NULL AND NOT isnan(loudness)) AS m_loudness,
    avg(speechiness) FILTER (WHERE speechiness IS NOT NULL AND NOT isnan(speechiness)) AS m_speechiness,
    avg(acousticness) FILTER (WHERE acousticness IS NOT NULL AND NOT isnan(acousticness)) AS m_acousticness,
    avg(instrumentalness) FILTER (WHERE instrumentalness IS NOT NULL AND NOT isnan(instrumentalness)) AS m_instrumentalness,
    avg(liveness) FILTER (WHERE liveness IS NOT NULL AND NOT isnan(liveness)) AS m_liveness,
    avg(valence) FILTER (WHERE valence IS NOT NULL AND NOT isnan(valence)) AS m_valence,
    avg(tempo) FILTER (WHERE tempo IS NOT NULL AND NOT isnan(tempo)) AS m_tempo
  FROM clean_f
),
imputed AS (
  SELECT clean_f.*,
    CASE WHEN danceability IS NULL OR isnan(danceability) THEN m_danceability ELSE danceability END AS danceability_imputed,
    CASE WHEN energy IS NULL OR isnan(energy) THEN m_energy ELSE energy END AS energy_imputed,
    CASE WHEN loudness IS NULL OR isnan(loudness) THEN m_loudness ELSE loudness END AS loudness_imputed,
    CASE WHEN speechiness IS NULL OR isnan(speechiness) THEN m_speechiness ELSE speechiness END AS speechiness_imputed,
    CASE WHEN acousticness IS NULL OR isnan(acousticness) THEN m_acousticness ELSE acousticness END AS acousticness_imputed,
    CASE WHEN instrumentalness IS NULL OR isnan(instrumentalness) THEN m_instrumentalness ELSE instrumentalness END AS instrumentalness_imputed,
    CASE WHEN liveness IS NULL OR isnan(liveness) THEN m_liveness ELSE liveness END AS liveness_imputed,
    CASE WHEN valence IS NULL OR isnan(valence) THEN m_valence ELSE valence END AS valence_imputed,
    CASE WHEN tempo IS NULL OR isnan(tempo) THEN m_tempo ELSE tempo END AS tempo_imputed
  FROM clean_f, means
),
ids AS (SELECT DISTINCT track_id FROM imputed WHERE track_id IS NOT NULL),
h0 AS (SELECT track_id, CAST(42 AS HUGEINT) AS h, CAST(ascii(substr(track_id, 1, 1)) AS HUGEINT) * 1 + CAST(ascii(substr(track_id, 2, 1)) AS HUGEINT) * 256 + CAST(ascii(substr(track_id, 3, 1)) AS HUGEINT) * 65536 + CAST(ascii(substr(track_id, 4, 1)) AS HUGEINT) * 16777216 AS w0, CAST(ascii(substr(track_id, 5, 1)) AS HUGEINT) * 1 + CAST(ascii(substr(track_id, 6, 1)) AS HUGEINT) * 256 + CAST(ascii(substr(track_id, 7, 1)) AS HUGEINT) * 65536 + CAST(ascii(substr(track_id, 8, 1)) AS HUGEINT) * 16777216 AS w1, CAST(ascii(substr(track_id, 9, 1)) AS HUGEINT) * 1 + CAST(ascii(substr(track_id, 10, 1)) AS HUGEINT) * 256 + CAST(ascii(substr(track_id, 11, 1)) AS HUGEINT) * 65536 + CAST(ascii(substr(track_id, 12, 1)) AS HUGEINT) * 16777216 AS w2, CAST(ascii(substr(track_id, 13, 1)) AS HUGEINT) * 1 + CAST(ascii(substr(track_id, 14, 1)) AS HUGEINT) * 256 + CAST(ascii(substr(track_id, 15, 1)) AS HUGEINT) * 65536 + CAST(ascii(substr(track_id, 16, 1)) AS HUGEINT) * 16777216 AS w3, CAST(ascii(substr(track_id, 17, 1)) AS HUGEINT) * 1 + CAST(ascii(substr(track_id, 18, 1)) AS HUGEINT) * 256 + CAST(ascii(substr(track_id, 19, 1)) AS HUGEINT) * 65536 + CAST(ascii(substr(track_id, 20, 1)) AS HUGEINT) * 16777216 AS w4, CAST(ascii(substr(track_id, 21, 1)) AS HUGEINT) AS w5, CAST(ascii(substr(track_id, 22, 1)) AS HUGEINT) AS w6 FROM ids),
h0a AS (SELECT track_id, h, w1, w2, w3, w4, w5, w6, ((((w0 * 3432918353) % 4294967296) << 15) | (((w0 * 3432918353) % 4294967296) >> 17)) % 4294967296 AS k FROM h0),
h0b AS (SELECT track_id, w1, w2, w3, w4, w5, w6, xor(h, (k * 461845907) % 4294967296) AS h FROM h0a),
h0c AS (SELECT track_id, w1, w2, w3, w4, w5, w6, ((((h) << 13) | ((h) >> 19)) % 4294967296 * 5 + 3864292196) % 4294967296 AS h FROM h0b),
h1a AS (SELECT track_id, h, w2, w3, w4, w5, w6, ((((w1 * 3432918353) % 4294967296) << 15) | (((w1 * 3432918353) % 4294967296) >> 17)) % 4294967296 AS k FROM h0c),
h1b AS (SELECT track_id, w2, w3, w4, w5, w6, xor(h, (k * 461845907) % 4294967296) AS h FROM h1a),
h1c AS (SELECT track_id, w2, w3, w4, w5, w6, ((((h) << 13) | ((h) >> 19)) % 4294967296 * 5 + 3864292196) % 4294967296 AS h FROM h1b),
h2a AS (SELECT track_id, h, w3, w4, w5, w6, ((((w2 * 3432918353) % 4294967296) << 15) | (((w2 * 3432918353) % 4294967296) >> 17)) % 4294967296 AS k FROM h1c),
h2b AS (SELECT track_id, w3, w4, w5, w6, xor(h, (k * 461845907) % 4294967296) AS h FROM h2a),
h2c AS (SELECT track_id, w3, w4, w5, w6, ((((h) << 13) | ((h) >> 19)) % 4294967296 * 5 + 3864292196) % 4294967296 AS h FROM h2b),
h3a AS (SELECT track_id, h, w4, w5, w6, ((((w3 * 3432918353) % 4294967296) << 15) | (((w3 * 3432918353) % 4294967296) >> 17)) % 4294967296 AS k FROM h2c),
h3b AS (SELECT track_id, w4, w5, w6, xor(h, (k * 461845907) % 4294967296) AS h FROM h3a),
h3c AS (SELECT track_id, w4, w5, w6, ((((h) << 13) | ((h) >> 19)) % 4294967296 * 5 + 3864292196) % 4294967296 AS h FROM h3b),
h4a AS (SELECT track_id, h, w5, w6, ((((w4 * 3432918353) % 4294967296) << 15) | (((w4 * 3432918353) % 4294967296) >> 17)) % 4294967296 AS k FROM h3c),
h4b AS (SELECT track_id, w5, w6, xor(h, (k * 461845907) % 4294967296) AS h FROM h4a),
h4c AS (SELECT track_id, w5, w6, ((((h) << 13) | ((h) >> 19)) % 4294967296 * 5 + 3864292196) % 4294967296 AS h FROM h4b),
h5a AS (SELECT track_id, h, w6, ((((w5 * 3432918353) % 4294967296) << 15) | (((w5 * 3432918353) % 4294967296) >> 17)) % 4294967296 AS k FROM h4c),
h5b AS (SELECT track_id, w6, xor(h, (k * 461845907) % 4294967296) AS h FROM h5a),
h5c AS (SELECT track_id, w6, ((((h) << 13) | ((h) >> 19)) % 4294967296 * 5 + 3864292196) % 4294967296 AS h FROM h5b),
h6a AS (SELECT track_id, h, ((((w6 * 3432918353) % 4294967296) << 15) | (((w6 * 3432918353) % 4294967296) >> 17)) % 4294967296 AS k FROM h5c),
h6b AS (SELECT track_id, xor(h, (k * 461845907) % 4294967296) AS h FROM h6a),
h6c AS (SELECT track_id, ((((h) << 13) | ((h) >> 19)) % 4294967296 * 5 + 3864292196) % 4294967296 AS h FROM h6b),
hf1 AS (SELECT track_id, xor(h, 22) AS h FROM h6c),
hf2 AS (SELECT track_id, (xor(h, h >> 16) * 2246822507) % 4294967296 AS h FROM hf1),
hf3 AS (SELECT track_id, (xor(h, h >> 13) * 3266489909) % 4294967296 AS h FROM hf2),
hf4 AS (SELECT track_id, xor(h, h >> 16) AS h FROM hf3),
hids AS (SELECT track_id, CAST(abs(CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END) % 2147483648 AS INTEGER) AS item_id_int FROM hf4),
husers AS (SELECT track_id, item_id_int, CAST(item_id_int % 100000 AS INTEGER) AS user_id FROM hids)
SELECT p.artist_name, p.track_name, p.track_id, u.item_id_int, p.genre, p.popularity_numeric, p.danceability_imputed, p.energy_imputed, p.loudness_imputed, p.speechiness_imputed, p.acousticness_imputed, p.instrumentalness_imputed, p.liveness_imputed, p.valence_imputed, p.tempo_imputed
FROM imputed p JOIN husers u ON p.track_id = u.track_id
