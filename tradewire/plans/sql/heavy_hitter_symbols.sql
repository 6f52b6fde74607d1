WITH c AS (SELECT symbol, count(*) AS est_rows FROM trade_records GROUP BY symbol)
SELECT symbol, est_rows FROM c WHERE est_rows >= 0.01 * (SELECT count(*) FROM trade_records)
