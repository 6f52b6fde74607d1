WITH typed AS (
    SELECT symbol,
           CASE WHEN regexp_full_match(last_price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(last_price AS DECIMAL(20,8)) END AS price,
           CASE WHEN regexp_full_match("timestamp", '-?([0-9]{1,15}|[0-8][0-9]{15})') THEN epoch_ms(CAST("timestamp" AS BIGINT)) END AS ts,
           CASE WHEN regexp_full_match(volume, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(volume AS DECIMAL(20,8)) END AS volume,
           CASE WHEN regexp_full_match(trade_conditions, '\[\s*((''([^''\\]|\\.)*''|"([^"\\]|\\.)*")(\s*,\s*(''([^''\\]|\\.)*''|"([^"\\]|\\.)*"))*)?\s*\]')
                THEN list_transform(regexp_extract_all(trade_conditions, '''[^'']*''|"[^"]*"'), lambda x: x[2:-2]) END AS conditions
    FROM trade_records
), priced AS (SELECT * FROM typed WHERE ts IS NOT NULL AND price IS NOT NULL),
t AS (SELECT symbol, sum(CAST(price AS DOUBLE) * CAST(volume AS DOUBLE)) AS turnover, count(*) AS trades FROM priced WHERE volume IS NOT NULL GROUP BY symbol),
r AS (SELECT *, row_number() OVER (ORDER BY turnover DESC, symbol ASC) AS rank FROM t)
SELECT CAST(rank AS INTEGER) AS rank, symbol, turnover, trades FROM r WHERE rank <= 20
