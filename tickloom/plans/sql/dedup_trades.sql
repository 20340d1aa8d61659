SELECT seq, exchange_id, symbol, mkt_type, timestamp, trade_id, side, price, amount, count(*) OVER trade AS copies
FROM trades
WINDOW trade AS (PARTITION BY exchange_id, symbol, mkt_type, trade_id)
QUALIFY row_number() OVER (trade ORDER BY timestamp, seq) = 1
