-- Message verdicts: null, invalid UTF-8, blank, a quote that does not close
-- properly, an unquoted line break followed by more text, or not 20 fields.
WITH m AS (
  SELECT "partition", "offset", "timestamp", value, try(decode(value)) AS t FROM track_messages
),
b AS (
  SELECT *, regexp_replace(t, '(^|[,\r\n])"(?:[^"]|"")*"', '\1q', 'g') AS bq FROM m
),
j AS (
  SELECT "partition", "offset", "timestamp", value, t,
    CASE WHEN value IS NULL THEN 'null_value'
         WHEN t IS NULL THEN 'invalid_utf8'
         WHEN regexp_full_match(t, '[ \t\n\x0B\f\r]*') THEN 'empty'
         WHEN NOT regexp_full_match(t, '(?:"(?:[^"]|"")*"|(?:[^",\r\n][^,\r\n]*)?)(?:[,\r\n](?:"(?:[^"]|"")*"|(?:[^",\r\n][^,\r\n]*)?))*') THEN 'unclosed_quote'
         WHEN regexp_matches(bq, '[\r\n]+[^\r\n]') THEN 'multiple_records'
         WHEN length(bq) - length(replace(bq, ',', '')) + 1 <> 20 THEN 'wrong_width'
    END AS reason
  FROM b
),
d AS (
  SELECT "partition", "offset", "timestamp", value,
    list_transform(regexp_extract_all(',' || t, ',("(?:[^"]|"")*"|[^",\r\n][^,\r\n]*|)', 1),
      lambda x: CASE WHEN x = '' THEN NULL
                     WHEN x[1] = '"' THEN replace(substr(x, 2, length(x) - 2), '""', '"')
                     ELSE x END) AS f
  FROM j WHERE reason IS NULL
),
n AS (
  SELECT *, row_number() OVER (ORDER BY "partition", "offset") - 1 AS ordinal FROM d
),
nb AS (SELECT *, CAST(ordinal // 386588 + 1 AS INTEGER) AS batch_no FROM n)
  SELECT batch_no, 'danceability' AS feature,
    count(*) FILTER (WHERE (CASE WHEN regexp_full_match(f[8], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(f[8] AS DOUBLE) WHEN f[8] = 'NaN' THEN CAST('NaN' AS DOUBLE) END) IS NOT NULL AND NOT isnan(CASE WHEN regexp_full_match(f[8], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(f[8] AS DOUBLE) WHEN f[8] = 'NaN' THEN CAST('NaN' AS DOUBLE) END)) AS n_values,
    avg(CASE WHEN regexp_full_match(f[8], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(f[8] AS DOUBLE) WHEN f[8] = 'NaN' THEN CAST('NaN' AS DOUBLE) END) FILTER (WHERE (CASE WHEN regexp_full_match(f[8], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(f[8] AS DOUBLE) WHEN f[8] = 'NaN' THEN CAST('NaN' AS DOUBLE) END) IS NOT NULL AND NOT isnan(CASE WHEN regexp_full_match(f[8], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(f[8] AS DOUBLE) WHEN f[8] = 'NaN' THEN CAST('NaN' AS DOUBLE) END)) AS mean
  FROM nb WHERE batch_no <= 3 GROUP BY batch_no
UNION ALL
  SELECT batch_no, 'energy' AS feature,
    count(*) FILTER (WHERE (CASE WHEN regexp_full_match(f[9], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(f[9] AS DOUBLE) WHEN f[9] = 'NaN' THEN CAST('NaN' AS DOUBLE) END) IS NOT NULL AND NOT isnan(CASE WHEN regexp_full_match(f[9], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(f[9] AS DOUBLE) WHEN f[9] = 'NaN' THEN CAST('NaN' AS DOUBLE) END)) AS n_values,
    avg(CASE WHEN regexp_full_match(f[9], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(f[9] AS DOUBLE) WHEN f[9] = 'NaN' THEN CAST('NaN' AS DOUBLE) END) FILTER (WHERE (CASE WHEN regexp_full_match(f[9], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(f[9] AS DOUBLE) WHEN f[9] = 'NaN' THEN CAST('NaN' AS DOUBLE) END) IS NOT NULL AND NOT isnan(CASE WHEN regexp_full_match(f[9], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(f[9] AS DOUBLE) WHEN f[9] = 'NaN' THEN CAST('NaN' AS DOUBLE) END)) AS mean
  FROM nb WHERE batch_no <= 3 GROUP BY batch_no
UNION ALL
  SELECT batch_no, 'loudness' AS feature,
    count(*) FILTER (WHERE (CASE WHEN regexp_full_match(f[11], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(f[11] AS DOUBLE) WHEN f[11] = 'NaN' THEN CAST('NaN' AS DOUBLE) END) IS NOT NULL AND NOT isnan(CASE WHEN regexp_full_match(f[11], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(f[11] AS DOUBLE) WHEN f[11] = 'NaN' THEN CAST('NaN' AS DOUBLE) END)) AS n_values,
    avg(CASE WHEN regexp_full_match(f[11], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(f[11] AS DOUBLE) WHEN f[11] = 'NaN' THEN CAST('NaN' AS DOUBLE) END) FILTER (WHERE (CASE WHEN regexp_full_match(f[11], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(f[11] AS DOUBLE) WHEN f[11] = 'NaN' THEN CAST('NaN' AS DOUBLE) END) IS NOT NULL AND NOT isnan(CASE WHEN regexp_full_match(f[11], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(f[11] AS DOUBLE) WHEN f[11] = 'NaN' THEN CAST('NaN' AS DOUBLE) END)) AS mean
  FROM nb WHERE batch_no <= 3 GROUP BY batch_no
UNION ALL
  SELECT batch_no, 'speechiness' AS feature,
    count(*) FILTER (WHERE (CASE WHEN regexp_full_match(f[13], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(f[13] AS DOUBLE) WHEN f[13] = 'NaN' THEN CAST('NaN' AS DOUBLE) END) IS NOT NULL AND NOT isnan(CASE WHEN regexp_full_match(f[13], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(f[13] AS DOUBLE) WHEN f[13] = 'NaN' THEN CAST('NaN' AS DOUBLE) END)) AS n_values,
    avg(CASE WHEN regexp_full_match(f[13], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(f[13] AS DOUBLE) WHEN f[13] = 'NaN' THEN CAST('NaN' AS DOUBLE) END) FILTER (WHERE (CASE WHEN regexp_full_match(f[13], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(f[13] AS DOUBLE) WHEN f[13] = 'NaN' THEN CAST('NaN' AS DOUBLE) END) IS NOT NULL AND NOT isnan(CASE WHEN regexp_full_match(f[13], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(f[13] AS DOUBLE) WHEN f[13] = 'NaN' THEN CAST('NaN' AS DOUBLE) END)) AS mean
  FROM nb WHERE batch_no <= 3 GROUP BY batch_no
UNION ALL
  SELECT batch_no, 'acousticness' AS feature,
    count(*) FILTER (WHERE (CASE WHEN regexp_full_match(f[14], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(f[14] AS DOUBLE) WHEN f[14] = 'NaN' THEN CAST('NaN' AS DOUBLE) END) IS NOT NULL AND NOT isnan(CASE WHEN regexp_full_match(f[14], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(f[14] AS DOUBLE) WHEN f[14] = 'NaN' THEN CAST('NaN' AS DOUBLE) END)) AS n_values,
    avg(CASE WHEN regexp_full_match(f[14], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(f[14] AS DOUBLE) WHEN f[14] = 'NaN' THEN CAST('NaN' AS DOUBLE) END) FILTER (WHERE (CASE WHEN regexp_full_match(f[14], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(f[14] AS DOUBLE) WHEN f[14] = 'NaN' THEN CAST('NaN' AS DOUBLE) END) IS NOT NULL AND NOT isnan(CASE WHEN regexp_full_match(f[14], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(f[14] AS DOUBLE) WHEN f[14] = 'NaN' THEN CAST('NaN' AS DOUBLE) END)) AS mean
  FROM nb WHERE batch_no <= 3 GROUP BY batch_no
UNION ALL
  SELECT batch_no, 'instrumentalness' AS feature,
    count(*) FILTER (WHERE (CASE WHEN regexp_full_match(f[15], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(f[15] AS DOUBLE) WHEN f[15] = 'NaN' THEN CAST('NaN' AS DOUBLE) END) IS NOT NULL AND NOT isnan(CASE WHEN regexp_full_match(f[15], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(f[15] AS DOUBLE) WHEN f[15] = 'NaN' THEN CAST('NaN' AS DOUBLE) END)) AS n_values,
    avg(CASE WHEN regexp_full_match(f[15], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(f[15] AS DOUBLE) WHEN f[15] = 'NaN' THEN CAST('NaN' AS DOUBLE) END) FILTER (WHERE (CASE WHEN regexp_full_match(f[15], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(f[15] AS DOUBLE) WHEN f[15] = 'NaN' THEN CAST('NaN' AS DOUBLE) END) IS NOT NULL AND NOT isnan(CASE WHEN regexp_full_match(f[15], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(f[15] AS DOUBLE) WHEN f[15] = 'NaN' THEN CAST('NaN' AS DOUBLE) END)) AS mean
  FROM nb WHERE batch_no <= 3 GROUP BY batch_no
UNION ALL
  SELECT batch_no, 'liveness' AS feature,
    count(*) FILTER (WHERE (CASE WHEN regexp_full_match(f[16], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(f[16] AS DOUBLE) WHEN f[16] = 'NaN' THEN CAST('NaN' AS DOUBLE) END) IS NOT NULL AND NOT isnan(CASE WHEN regexp_full_match(f[16], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(f[16] AS DOUBLE) WHEN f[16] = 'NaN' THEN CAST('NaN' AS DOUBLE) END)) AS n_values,
    avg(CASE WHEN regexp_full_match(f[16], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(f[16] AS DOUBLE) WHEN f[16] = 'NaN' THEN CAST('NaN' AS DOUBLE) END) FILTER (WHERE (CASE WHEN regexp_full_match(f[16], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(f[16] AS DOUBLE) WHEN f[16] = 'NaN' THEN CAST('NaN' AS DOUBLE) END) IS NOT NULL AND NOT isnan(CASE WHEN regexp_full_match(f[16], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(f[16] AS DOUBLE) WHEN f[16] = 'NaN' THEN CAST('NaN' AS DOUBLE) END)) AS mean
  FROM nb WHERE batch_no <= 3 GROUP BY batch_no
UNION ALL
  SELECT batch_no, 'valence' AS feature,
    count(*) FILTER (WHERE (CASE WHEN regexp_full_match(f[17], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(f[17] AS DOUBLE) WHEN f[17] = 'NaN' THEN CAST('NaN' AS DOUBLE) END) IS NOT NULL AND NOT isnan(CASE WHEN regexp_full_match(f[17], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(f[17] AS DOUBLE) WHEN f[17] = 'NaN' THEN CAST('NaN' AS DOUBLE) END)) AS n_values,
    avg(CASE WHEN regexp_full_match(f[17], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(f[17] AS DOUBLE) WHEN f[17] = 'NaN' THEN CAST('NaN' AS DOUBLE) END) FILTER (WHERE (CASE WHEN regexp_full_match(f[17], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(f[17] AS DOUBLE) WHEN f[17] = 'NaN' THEN CAST('NaN' AS DOUBLE) END) IS NOT NULL AND NOT isnan(CASE WHEN regexp_full_match(f[17], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(f[17] AS DOUBLE) WHEN f[17] = 'NaN' THEN CAST('NaN' AS DOUBLE) END)) AS mean
  FROM nb WHERE batch_no <= 3 GROUP BY batch_no
UNION ALL
  SELECT batch_no, 'tempo' AS feature,
    count(*) FILTER (WHERE (CASE WHEN regexp_full_match(f[18], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(f[18] AS DOUBLE) WHEN f[18] = 'NaN' THEN CAST('NaN' AS DOUBLE) END) IS NOT NULL AND NOT isnan(CASE WHEN regexp_full_match(f[18], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(f[18] AS DOUBLE) WHEN f[18] = 'NaN' THEN CAST('NaN' AS DOUBLE) END)) AS n_values,
    avg(CASE WHEN regexp_full_match(f[18], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(f[18] AS DOUBLE) WHEN f[18] = 'NaN' THEN CAST('NaN' AS DOUBLE) END) FILTER (WHERE (CASE WHEN regexp_full_match(f[18], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(f[18] AS DOUBLE) WHEN f[18] = 'NaN' THEN CAST('NaN' AS DOUBLE) END) IS NOT NULL AND NOT isnan(CASE WHEN regexp_full_match(f[18], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(f[18] AS DOUBLE) WHEN f[18] = 'NaN' THEN CAST('NaN' AS DOUBLE) END)) AS mean
  FROM nb WHERE batch_no <= 3 GROUP BY batch_no
