-- Messages more than a minute older than an earlier message of their partition.
WITH m AS (
  SELECT "partition", "offset", "timestamp",
    max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset"
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM track_messages
)
SELECT "partition", "offset", "timestamp", prior_max,
  epoch_us(prior_max) - epoch_us("timestamp") AS lateness_us
FROM m WHERE epoch_us(prior_max) - epoch_us("timestamp") > 60000000
