WITH typed AS (
    SELECT symbol,
           CASE WHEN regexp_full_match(last_price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(last_price AS DECIMAL(20,8)) END AS price,
           CASE WHEN regexp_full_match("timestamp", '-?([0-9]{1,15}|[0-8][0-9]{15})') THEN epoch_ms(CAST("timestamp" AS BIGINT)) END AS ts,
           CASE WHEN regexp_full_match(volume, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(volume AS DECIMAL(20,8)) END AS volume,
           CASE WHEN regexp_full_match(trade_conditions, '\[\s*((''([^''\\]|\\.)*''|"([^"\\]|\\.)*")(\s*,\s*(''([^''\\]|\\.)*''|"([^"\\]|\\.)*"))*)?\s*\]')
                THEN list_transform(regexp_extract_all(trade_conditions, '''[^'']*''|"[^"]*"'), lambda x: x[2:-2]) END AS conditions
    FROM trade_records
),
s AS (SELECT symbol, CAST((hour(ts) * 60 + minute(ts)) // 30 AS INTEGER) AS slot, CAST(sum(volume) AS DECIMAL(30,8)) AS volume
      FROM typed WHERE ts IS NOT NULL AND volume IS NOT NULL GROUP BY ALL),
t AS (SELECT *, sum(volume) OVER (PARTITION BY symbol) AS total FROM s)
SELECT symbol, slot, volume, CAST(volume AS DOUBLE) / CAST(total AS DOUBLE) AS share FROM t WHERE total <> 0
