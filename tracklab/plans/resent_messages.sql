-- Values delivered two or more times, with the first copy's position.
SELECT value, count(*) AS n_copies,
  arg_min("partition", ("partition", "offset")) AS first_partition,
  arg_min("offset", ("partition", "offset")) AS first_offset
FROM track_messages WHERE value IS NOT NULL
GROUP BY value HAVING count(*) >= 2
