WITH typed AS (
    SELECT symbol,
           CASE WHEN regexp_full_match(last_price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(last_price AS DECIMAL(20,8)) END AS price,
           CASE WHEN regexp_full_match("timestamp", '-?([0-9]{1,15}|[0-8][0-9]{15})') THEN epoch_ms(CAST("timestamp" AS BIGINT)) END AS ts,
           CASE WHEN regexp_full_match(volume, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(volume AS DECIMAL(20,8)) END AS volume,
           CASE WHEN regexp_full_match(trade_conditions, '\[\s*((''([^''\\]|\\.)*''|"([^"\\]|\\.)*")(\s*,\s*(''([^''\\]|\\.)*''|"([^"\\]|\\.)*"))*)?\s*\]')
                THEN list_transform(regexp_extract_all(trade_conditions, '''[^'']*''|"[^"]*"'), lambda x: x[2:-2]) END AS conditions
    FROM trade_records
), priced AS (SELECT * FROM typed WHERE ts IS NOT NULL AND price IS NOT NULL), bars AS (
    SELECT symbol, time_bucket(INTERVAL '1 hour', ts, TIMESTAMP '1970-01-01') AS b,
           arg_min(price, (ts, price)) AS open, max(price) AS high, min(price) AS low,
           arg_max(price, (ts, price)) AS close, CAST(sum(volume) AS DECIMAL(30,8)) AS volume, count(*) AS trades
    FROM priced GROUP BY ALL
),
prev AS (SELECT symbol, b, close, lag(b) OVER w AS pb, lag(close) OVER w AS prev_close FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY b))
SELECT symbol, (b) AT TIME ZONE 'UTC' AS bar_start, (pb) AT TIME ZONE 'UTC' AS prev_bar_start, close, prev_close,
       CASE WHEN close <> 0 AND prev_close <> 0 THEN CAST(close AS DOUBLE) / CAST(prev_close AS DOUBLE) - 1 END AS simple_return,
       CASE WHEN close <> 0 AND prev_close <> 0 THEN ln(CAST(close AS DOUBLE) / CAST(prev_close AS DOUBLE)) END AS log_return
FROM prev WHERE pb IS NOT NULL
