-- Rows per kind of popularity text and whether the filter keeps them.
WITH kinds AS (
  SELECT CASE WHEN popularity IS NULL OR popularity = '' THEN 'missing'
              WHEN popularity = 'NaN' THEN 'nan'
              WHEN regexp_full_match(trim(popularity, ' '), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN 'number'
              ELSE 'text' END AS kind
  FROM track_rows
)
SELECT kind, count(*) AS n_rows, kind IN ('number', 'nan') AS kept FROM kinds GROUP BY kind
