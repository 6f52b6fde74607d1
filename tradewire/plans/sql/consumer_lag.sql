WITH cur AS (SELECT group_id, "partition", arg_max(committed_offset, (committed_at, committed_offset)) AS committed_offset,
                max(committed_at) AS committed_at FROM consumer_commits WHERE topic = 'price' GROUP BY ALL),
offs AS (SELECT DISTINCT "partition", "offset" FROM price_topic WHERE topic = 'price'),
ends AS (SELECT "partition", max("offset") + 1 AS end_offset FROM offs GROUP BY ALL)
SELECT c.group_id, c."partition", c.committed_offset, c.committed_at, e.end_offset,
       CASE WHEN e.end_offset IS NOT NULL THEN greatest(e.end_offset - c.committed_offset, 0) END AS lag_offsets,
       (SELECT count(*) FROM offs o WHERE o."partition" = c."partition" AND o."offset" >= c.committed_offset) AS lag_records
FROM cur c LEFT JOIN ends e USING ("partition")
