-- Commits that move a group's position backwards.
WITH c AS (
  SELECT group_id, "partition", committed_at, committed_offset AS to_offset,
    lag(committed_offset) OVER (PARTITION BY group_id, "partition"
                                ORDER BY committed_at, committed_offset DESC) AS from_offset
  FROM consumer_commits
)
SELECT group_id, "partition", committed_at, from_offset, to_offset, from_offset - to_offset AS replayed
FROM c WHERE to_offset < from_offset
