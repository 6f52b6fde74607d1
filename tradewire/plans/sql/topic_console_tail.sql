WITH marks AS (SELECT "partition", arg_max(committed_offset, (committed_at, committed_offset)) AS mark
               FROM consumer_commits WHERE topic = 'price' AND group_id = 'console-tail' GROUP BY ALL),
recs AS (SELECT * FROM price_topic WHERE topic = 'price' QUALIFY row_number() OVER (PARTITION BY "partition", "offset") = 1)
SELECT r."partition", r."offset",
       'price:' || r."partition" || ':' || r."offset" || ': key=' || coalesce(decode(r.key), 'None') || ' value=' || coalesce(decode(r.value), 'None') AS line
FROM recs r JOIN marks m ON r."partition" = m."partition" WHERE r."offset" >= m.mark
