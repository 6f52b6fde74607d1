WITH typed AS (
    SELECT symbol,
           CASE WHEN regexp_full_match(last_price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(last_price AS DECIMAL(20,8)) END AS price,
           CASE WHEN regexp_full_match("timestamp", '-?([0-9]{1,15}|[0-8][0-9]{15})') THEN epoch_ms(CAST("timestamp" AS BIGINT)) END AS ts,
           CASE WHEN regexp_full_match(volume, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(volume AS DECIMAL(20,8)) END AS volume,
           CASE WHEN regexp_full_match(trade_conditions, '\[\s*((''([^''\\]|\\.)*''|"([^"\\]|\\.)*")(\s*,\s*(''([^''\\]|\\.)*''|"([^"\\]|\\.)*"))*)?\s*\]')
                THEN list_transform(regexp_extract_all(trade_conditions, '''[^'']*''|"[^"]*"'), lambda x: x[2:-2]) END AS conditions
    FROM trade_records
),
t AS (SELECT symbol, ts, volume, lag(ts) OVER (PARTITION BY symbol ORDER BY ts) AS prev FROM typed WHERE ts IS NOT NULL),
f AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev >= INTERVAL '5 minutes' THEN 1 ELSE 0 END) OVER (PARTITION BY symbol ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM t)
SELECT symbol, (min(ts)) AT TIME ZONE 'UTC' AS session_start, (max(ts) + INTERVAL '5 minutes') AT TIME ZONE 'UTC' AS session_end,
       count(*) AS trades, CAST(sum(volume) AS DECIMAL(30,8)) AS volume
FROM f GROUP BY symbol, sid
