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
prev AS (SELECT symbol, b, close, lag(close) OVER (PARTITION BY symbol ORDER BY b) AS prev_close FROM bars),
r AS (SELECT symbol, b, ln(CAST(close AS DOUBLE) / CAST(prev_close AS DOUBLE)) AS lr FROM prev
      WHERE prev_close IS NOT NULL AND close <> 0 AND prev_close <> 0
        AND symbol IN (SELECT symbol FROM instruments WHERE subscribed)),
pairs AS (SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, a.lr AS x, b.lr AS y FROM r a JOIN r b ON a.b = b.b AND a.symbol < b.symbol)
SELECT symbol_a, symbol_b, count(*) AS common_hours,
       CASE WHEN var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS correlation
FROM pairs GROUP BY ALL HAVING count(*) >= 30
