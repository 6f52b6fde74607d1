SELECT * FROM trade_records UNION ALL SELECT * FROM trade_records
