SELECT t.seq, t.exchange_id, t.symbol, t.mkt_type, t.timestamp,
       sum(p.price * p.signed_amount) FILTER (p.timestamp >= t.timestamp - 1000) AS flow_1s,
       sum(p.price * p.signed_amount) FILTER (p.timestamp >= t.timestamp - 2000) AS flow_2s
FROM (FROM valid_trades, range(3) seconds(back)) t
JOIN valid_trades p
    ON p.exchange_id = t.exchange_id AND p.symbol = t.symbol AND p.mkt_type = t.mkt_type
    AND p.timestamp // 1000 = t.timestamp // 1000 - t.back AND (p.timestamp, p.seq) <= (t.timestamp, t.seq)
GROUP BY ALL
