SELECT * FROM journal_scan WHERE tag = 'TRADE_CLOSE'
