SELECT t.seq, t.exchange_id, t.symbol, t.mkt_type, t.timestamp, t.price,
       q.seq AS quote_seq, q.timestamp AS quote_timestamp, q.best_bid, q.best_ask
FROM trades t
ASOF LEFT JOIN (FROM quotes WHERE is_last) q USING (exchange_id, symbol, mkt_type, timestamp)
