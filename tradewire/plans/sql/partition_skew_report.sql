WITH d AS (SELECT * FROM price_topic QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1),
a AS (SELECT topic, "partition", decode(key) AS key_text, count(*) AS records, CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS value_bytes
      FROM d GROUP BY ALL)
SELECT *, records / sum(records) OVER (PARTITION BY topic, "partition") AS share FROM a
