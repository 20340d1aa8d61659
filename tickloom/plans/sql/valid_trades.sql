SELECT *,
       CASE WHEN side = 'buy' THEN amount ELSE -amount END AS signed_amount,
       seq = max(seq) OVER (PARTITION BY exchange_id, symbol, mkt_type, timestamp) AS is_last
FROM trades
WHERE price > 0 AND amount > 0
