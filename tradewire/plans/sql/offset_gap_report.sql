WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM price_topic),
l AS (SELECT *, lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev FROM o)
SELECT topic, "partition", prev + 1 AS first_missing, "offset" - 1 AS last_missing, "offset" - prev - 1 AS missing
FROM l WHERE "offset" > prev + 1
