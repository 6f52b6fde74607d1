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
             count(*) OVER (PARTITION BY symbol, CAST(ts AS DATE)) AS n FROM priced),
med AS (SELECT symbol, day, min(price) FILTER (WHERE pos = (n + 1) // 2) AS median FROM r GROUP BY symbol, day),
t AS (SELECT symbol, CAST(ts AS DATE) AS day, ts, price, count(*) AS copies FROM priced GROUP BY ALL),
j AS (SELECT t.*, med.median,
             CASE WHEN price = 0 THEN 'zero' WHEN price > median * 5 THEN 'high' WHEN price * 5 < median THEN 'low' END AS reason
      FROM t JOIN med USING (symbol, day))
SELECT symbol, (ts) AT TIME ZONE 'UTC' AS event_time, price, median, reason, copies FROM j WHERE reason IS NOT NULL
