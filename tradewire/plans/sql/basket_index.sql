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
), own AS (
    SELECT b.* FROM bars b JOIN (SELECT DISTINCT symbol FROM instruments WHERE subscribed) i ON b.symbol = i.symbol WHERE close > 0
), first_bars AS (SELECT symbol, min(b) AS joined, arg_min(close, b) AS base FROM own GROUP BY symbol),
hours AS (SELECT b AS h, count(*) AS traded FROM own GROUP BY b),
levels AS (
    SELECT h, traded, f.symbol, (SELECT arg_max(close, b) FROM own o WHERE o.symbol = f.symbol AND o.b <= h)::DOUBLE / base::DOUBLE AS level
    FROM hours JOIN first_bars f ON f.joined <= h
)
SELECT h AT TIME ZONE 'UTC' AS bar_start, 100 * avg(level) AS index_value, count(*) AS members, any_value(traded) AS traded FROM levels GROUP BY h
