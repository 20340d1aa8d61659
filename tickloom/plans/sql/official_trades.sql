SELECT * FROM normalize_trade_archives UNION ALL SELECT * FROM normalize_trade_pages
