WITH typed AS (
    SELECT symbol,
           CASE WHEN regexp_full_match(last_price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(last_price AS DECIMAL(20,8)) END AS price,
           CASE WHEN regexp_full_match("timestamp", '-?([0-9]{1,15}|[0-8][0-9]{15})') THEN epoch_ms(CAST("timestamp" AS BIGINT)) END AS ts,
           CASE WHEN regexp_full_match(volume, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(volume AS DECIMAL(20,8)) END AS volume,
           CASE WHEN regexp_full_match(trade_conditions, '\[\s*((''([^''\\]|\\.)*''|"([^"\\]|\\.)*")(\s*,\s*(''([^''\\]|\\.)*''|"([^"\\]|\\.)*"))*)?\s*\]')
                THEN list_transform(regexp_extract_all(trade_conditions, '''[^'']*''|"[^"]*"'), lambda x: x[2:-2]) END AS conditions
    FROM trade_records
),
v AS (SELECT symbol, volume, CAST(floor(log10(CAST(volume AS DOUBLE))) AS INTEGER) AS est FROM typed WHERE ts IS NOT NULL AND volume > 0),
b AS (SELECT symbol, volume,
             CASE WHEN CAST(volume AS DOUBLE) < 10.0 ^ est THEN est - 1 WHEN CAST(volume AS DOUBLE) >= 10.0 ^ (est + 1) THEN est + 1 ELSE est END AS bucket FROM v)
SELECT symbol, bucket, count(*) AS trades, CAST(sum(volume) AS DECIMAL(30,8)) AS volume FROM b GROUP BY ALL
