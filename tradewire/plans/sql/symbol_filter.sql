SELECT t.* FROM trade_records t WHERE t.symbol IN (SELECT symbol FROM instruments WHERE subscribed)
