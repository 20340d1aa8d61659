SELECT * FROM mark_price QUALIFY seq = max(seq) OVER (PARTITION BY exchange_id, symbol, timestamp)
