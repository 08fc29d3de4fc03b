-- Distance of each group's latest commit from the end of each partition.
WITH latest AS (
  SELECT group_id, "partition",
    arg_max(committed_offset, (committed_at, committed_offset)) AS committed_offset,
    max(committed_at) AS committed_at
  FROM consumer_commits GROUP BY group_id, "partition"
),
ends AS (SELECT "partition", max("offset") + 1 AS end_offset FROM track_messages GROUP BY "partition")
SELECT l.group_id, l."partition", l.committed_offset, l.committed_at, e.end_offset,
  e.end_offset - l.committed_offset AS lag
FROM latest l LEFT JOIN ends e ON l."partition" = e."partition"
