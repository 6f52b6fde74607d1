SELECT symbol, exchange, added_at FROM instruments
WHERE subscribed AND symbol NOT IN (SELECT DISTINCT symbol FROM trade_records)
