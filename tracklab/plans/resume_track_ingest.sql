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
latest AS (
  SELECT "partition", arg_max(committed_offset, (committed_at, committed_offset)) AS resume_offset
  FROM consumer_commits WHERE group_id = 'batch-writer' GROUP BY "partition"
),
v AS (
  SELECT j."partition", j."offset", coalesce(l.resume_offset, 0) AS resume_offset
  FROM j LEFT JOIN latest l ON j."partition" = l."partition" WHERE j.reason IS NULL
),
start AS (SELECT count(*) AS s FROM v WHERE "offset" < resume_offset),
r AS (
  SELECT "partition", "offset",
    CAST(((SELECT s FROM start) + row_number() OVER (ORDER BY "partition", "offset") - 1) // 386588 + 1 AS INTEGER) AS batch_no
  FROM v WHERE "offset" >= resume_offset
)
SELECT batch_no, "partition", "offset" FROM r WHERE batch_no <= 3
