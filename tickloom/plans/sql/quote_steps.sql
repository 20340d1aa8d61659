-- The order flow from the previous quote of the series to this one.
SELECT q.seq, q.exchange_id, q.symbol, q.mkt_type, q.timestamp, q.row_no, p.timestamp AS previous_timestamp,
       CASE sign(q.best_bid - p.best_bid)
           WHEN 1 THEN q.bid_volume WHEN 0 THEN q.bid_volume - p.bid_volume WHEN -1 THEN -p.bid_volume END
     + CASE sign(q.best_ask - p.best_ask)
           WHEN -1 THEN -q.ask_volume WHEN 0 THEN p.ask_volume - q.ask_volume WHEN 1 THEN p.ask_volume END AS step
FROM quotes q
LEFT JOIN quotes p
    ON p.exchange_id = q.exchange_id AND p.symbol = q.symbol AND p.mkt_type = q.mkt_type AND p.row_no = q.row_no - 1
