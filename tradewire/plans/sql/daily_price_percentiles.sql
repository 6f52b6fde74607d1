WITH typed AS (
    SELECT symbol,
           CASE WHEN regexp_full_match(last_price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(last_price AS DECIMAL(20,8)) END AS price,
           CASE WHEN regexp_full_match("timestamp", '-?([0-9]{1,15}|[0-8][0-9]{15})') THEN epoch_ms(CAST("timestamp" AS BIGINT)) END AS ts,
           CASE WHEN regexp_full_match(volume, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(volume AS DECIMAL(20,8)) END AS volume,
           CASE WHEN regexp_full_match(trade_conditions, '\[\s*((''([^''\\]|\\.)*''|"([^"\\]|\\.)*")(\s*,\s*(''([^''\\]|\\.)*''|"([^"\\]|\\.)*"))*)?\s*\]')
                THEN list_transform(regexp_extract_all(trade_conditions, '''[^'']*''|"[^"]*"'), lambda x: x[2:-2]) END AS conditions
    FROM trade_records
), priced AS (SELECT * FROM typed WHERE ts IS NOT NULL AND price IS NOT NULL),
r AS (SELECT symbol, CAST(ts AS DATE) AS day, price,
             row_number() OVER (PARTITION BY symbol, CAST(ts AS DATE) ORDER BY price) AS pos,
             count(*) OVER (PARTITION BY symbol, CAST(ts AS DATE)) AS n FROM priced)
SELECT symbol, day, n,
       min(CASE WHEN pos = greatest(1, (5 * n + 99) // 100) THEN price END) AS p05,
       min(CASE WHEN pos = greatest(1, (50 * n + 99) // 100) THEN price END) AS p50,
       min(CASE WHEN pos = greatest(1, (95 * n + 99) // 100) THEN price END) AS p95
FROM r GROUP BY symbol, day, n
