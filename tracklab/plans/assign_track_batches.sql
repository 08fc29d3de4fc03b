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
SELECT "partition", "offset", ordinal, batch_no FROM nb
