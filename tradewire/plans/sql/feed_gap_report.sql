WITH typed AS (
    SELECT symbol,
           CASE WHEN regexp_full_match(last_price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(last_price AS DECIMAL(20,8)) END AS price,
           CASE WHEN regexp_full_match("timestamp", '-?([0-9]{1,15}|[0-8][0-9]{15})') THEN epoch_ms(CAST("timestamp" AS BIGINT)) END AS ts,
           CASE WHEN regexp_full_match(volume, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(volume AS DECIMAL(20,8)) END AS volume,
           CASE WHEN regexp_full_match(trade_conditions, '\[\s*((''([^''\\]|\\.)*''|"([^"\\]|\\.)*")(\s*,\s*(''([^''\\]|\\.)*''|"([^"\\]|\\.)*"))*)?\s*\]')
                THEN list_transform(regexp_extract_all(trade_conditions, '''[^'']*''|"[^"]*"'), lambda x: x[2:-2]) END AS conditions
    FROM trade_records
),
d AS (SELECT DISTINCT symbol, ts FROM typed WHERE ts IS NOT NULL),
l AS (SELECT symbol, ts, lag(ts) OVER (PARTITION BY symbol ORDER BY ts) AS prev FROM d)
SELECT symbol, (prev) AT TIME ZONE 'UTC' AS gap_start, (ts) AT TIME ZONE 'UTC' AS gap_end, CAST(epoch_ms(ts) - epoch_ms(prev) AS BIGINT) AS gap_ms
FROM l WHERE ts - prev > INTERVAL '1 hour'
