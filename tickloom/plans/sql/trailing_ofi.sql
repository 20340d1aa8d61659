SELECT q.seq, q.exchange_id, q.symbol, q.mkt_type, q.timestamp,
       sum(if(s.previous_timestamp >= q.timestamp - 1000, s.step, 0)) AS ofi_1s,
       sum(if(s.previous_timestamp >= q.timestamp - 2000, s.step, 0)) AS ofi_2s
FROM (FROM quotes, range(3) seconds(back)) q
JOIN quote_steps s
    ON s.exchange_id = q.exchange_id AND s.symbol = q.symbol AND s.mkt_type = q.mkt_type
    AND s.timestamp // 1000 = q.timestamp // 1000 - q.back AND s.row_no <= q.row_no
GROUP BY ALL
