SELECT symbol, last_price, "timestamp", volume, trade_conditions, count(*) AS copies
FROM trade_records GROUP BY ALL HAVING count(*) >= 2
