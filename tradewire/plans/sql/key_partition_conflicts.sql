WITH d AS (SELECT DISTINCT * FROM price_topic WHERE topic = 'price' AND key IS NOT NULL),
p AS (SELECT decode(key) AS key_text, "partition", count(*) AS n FROM d GROUP BY ALL)
SELECT key_text, count(*) AS partitions, list_sort(list("partition")) AS partition_list, sum(n) AS records
FROM p GROUP BY key_text HAVING count(*) > 1
