WITH typed AS (
    SELECT symbol,
           CASE WHEN regexp_full_match(last_price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(last_price AS DECIMAL(20,8)) END AS price,
           CASE WHEN regexp_full_match("timestamp", '-?([0-9]{1,15}|[0-8][0-9]{15})') THEN epoch_ms(CAST("timestamp" AS BIGINT)) END AS ts,
           CASE WHEN regexp_full_match(volume, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(volume AS DECIMAL(20,8)) END AS volume,
           CASE WHEN regexp_full_match(trade_conditions, '\[\s*((''([^''\\]|\\.)*''|"([^"\\]|\\.)*")(\s*,\s*(''([^''\\]|\\.)*''|"([^"\\]|\\.)*"))*)?\s*\]')
                THEN list_transform(regexp_extract_all(trade_conditions, '''[^'']*''|"[^"]*"'), lambda x: x[2:-2]) END AS conditions
    FROM trade_records
), priced AS (SELECT * FROM typed WHERE ts IS NOT NULL AND price IS NOT NULL), daily AS (
    SELECT symbol, CAST(ts AS DATE) AS day,
           arg_min(price, (ts, price)) AS open, max(price) AS high, min(price) AS low,
           arg_max(price, (ts, price)) AS close, CAST(sum(volume) AS DECIMAL(30,8)) AS volume,
           sum(CASE WHEN volume IS NOT NULL THEN CAST(price AS DOUBLE) * CAST(volume AS DOUBLE) END) AS turnover,
           count(*) AS trades, min(ts) AS first_time, max(ts) AS last_time
    FROM priced GROUP BY ALL
),
p AS (SELECT symbol, day, close, lag(day) OVER w AS prev_day, lag(close) OVER w AS prev_close FROM daily WINDOW w AS (PARTITION BY symbol ORDER BY day))
SELECT symbol, day, close, prev_day, prev_close, CAST(close - prev_close AS DECIMAL(21,8)) AS change,
       CASE WHEN prev_close <> 0 THEN CAST(close - prev_close AS DOUBLE) / CAST(prev_close AS DOUBLE) * 100 END AS change_pct
FROM p
