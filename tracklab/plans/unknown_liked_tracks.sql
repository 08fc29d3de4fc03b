-- Per valid liked-song request: liked ids, unknown ids, whether the seed is known.
WITH liked AS (
  SELECT DISTINCT ON (request_id) request_id, body FROM api_requests WHERE endpoint = '/recommend'
),
j AS (
  SELECT request_id, body,
    CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_type(TRY_CAST(body AS JSON)) END AS t_body,
    CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
         THEN json_type(TRY_CAST(body AS JSON), '$.liked_songs') END AS t_ls,
    CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
              AND json_type(TRY_CAST(body AS JSON), '$.liked_songs') = 'ARRAY'
         THEN json_array_length(TRY_CAST(body AS JSON), '$.liked_songs') END AS n_ls,
    CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
              AND json_type(TRY_CAST(body AS JSON), '$.liked_songs') = 'ARRAY'
         THEN json_type(TRY_CAST(body AS JSON), '$.liked_songs[0]') END AS t_first
  FROM liked
),
v AS (
  SELECT request_id, body,
    CASE WHEN t_body IS NULL OR t_body <> 'OBJECT' THEN 'invalid_request'
         WHEN t_ls IS NULL OR t_ls = 'NULL' THEN 'no_liked_songs'
         WHEN t_ls <> 'ARRAY' THEN 'invalid_request'
         WHEN n_ls = 0 THEN 'no_liked_songs'
         WHEN t_first <> 'VARCHAR' THEN 'invalid_request'
         ELSE 'ok' END AS status,
    CAST(n_ls AS INTEGER) AS n_liked
  FROM j
),
idx AS (SELECT request_id, body, n_liked, unnest(range(n_liked)) AS i FROM v WHERE status = 'ok'),
e AS (
  SELECT request_id, n_liked, i,
    CASE WHEN json_type(TRY_CAST(body AS JSON), '$.liked_songs[' || i || ']') = 'VARCHAR'
         THEN json_extract_string(TRY_CAST(body AS JSON), '$.liked_songs[' || i || ']') END AS track_id
  FROM idx
),
known AS (SELECT DISTINCT track_id FROM track_rows WHERE track_id IS NOT NULL),
flagged AS (SELECT e.*, k.track_id IS NOT NULL AS is_known FROM e LEFT JOIN known k ON e.track_id = k.track_id)
SELECT request_id, CAST(count(*) AS INTEGER) AS n_liked,
  CAST(count(*) FILTER (WHERE NOT is_known) AS INTEGER) AS n_unknown,
  bool_or(is_known AND i = 0) AS seed_known
FROM flagged GROUP BY request_id
