WITH c AS (SELECT DISTINCT group_id, topic, "partition", committed_at, committed_offset FROM consumer_commits),
l AS (SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, topic, "partition" ORDER BY committed_at, committed_offset) AS prev_offset FROM c)
SELECT group_id, topic, "partition", committed_at, committed_offset, prev_offset, prev_offset - committed_offset AS rewind
FROM l WHERE committed_offset < prev_offset
