WITH typed AS (
    SELECT symbol,
           CASE WHEN regexp_full_match(last_price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(last_price AS DECIMAL(20,8)) END AS price,
           CASE WHEN regexp_full_match("timestamp", '-?([0-9]{1,15}|[0-8][0-9]{15})') THEN epoch_ms(CAST("timestamp" AS BIGINT)) END AS ts,
           CASE WHEN regexp_full_match(volume, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(volume AS DECIMAL(20,8)) END AS volume,
           CASE WHEN regexp_full_match(trade_conditions, '\[\s*((''([^''\\]|\\.)*''|"([^"\\]|\\.)*")(\s*,\s*(''([^''\\]|\\.)*''|"([^"\\]|\\.)*"))*)?\s*\]')
                THEN list_transform(regexp_extract_all(trade_conditions, '''[^'']*''|"[^"]*"'), lambda x: x[2:-2]) END AS conditions
    FROM trade_records
), priced AS (SELECT * FROM typed WHERE ts IS NOT NULL AND price IS NOT NULL),
w AS (SELECT p.symbol, s.ws, p.price, p.volume FROM priced p,
      LATERAL (SELECT unnest(generate_series(time_bucket(INTERVAL '1 minute', p.ts, TIMESTAMP '1970-01-01') - INTERVAL '9 minutes',
                                             time_bucket(INTERVAL '1 minute', p.ts, TIMESTAMP '1970-01-01'), INTERVAL '1 minute')) AS ws) s
      WHERE p.volume IS NOT NULL)
SELECT symbol, (ws) AT TIME ZONE 'UTC' AS window_start,
       CASE WHEN sum(volume) <> 0 THEN sum(CAST(price AS DOUBLE) * CAST(volume AS DOUBLE)) / CAST(sum(volume) AS DOUBLE) END AS vwap,
       CAST(sum(volume) AS DECIMAL(30,8)) AS volume, count(*) AS trades
FROM w GROUP BY ALL
