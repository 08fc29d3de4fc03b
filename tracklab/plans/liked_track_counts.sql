-- Top 20 tracks by the number of valid requests liking them.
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
idx AS (SELECT request_id, body, unnest(range(n_liked)) AS i FROM v WHERE status = 'ok'),
e AS (
  SELECT DISTINCT request_id, json_extract_string(TRY_CAST(body AS JSON), '$.liked_songs[' || i || ']') AS track_id
  FROM idx WHERE json_type(TRY_CAST(body AS JSON), '$.liked_songs[' || i || ']') = 'VARCHAR'
),
per AS (SELECT track_id, count(*) AS n_requests FROM e GROUP BY track_id)
SELECT CAST(row_number() OVER (ORDER BY n_requests DESC, track_id) AS INTEGER) AS rank, track_id, n_requests
FROM per ORDER BY rank LIMIT 20
