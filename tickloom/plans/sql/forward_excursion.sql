WITH paths AS (
    SELECT e.seq, e.exchange_id, e.symbol, e.timestamp, p.row_no, p.seq AS at_seq, p.timestamp AS at_timestamp,
           (p.best_bid / e.best_ask - 1) * 10000 - 8 AS net
    FROM swap_quotes e
    JOIN swap_quotes p
        ON p.exchange_id = e.exchange_id AND p.symbol = e.symbol
        AND p.row_no > e.row_no AND p.timestamp <= e.timestamp + 900000
    WHERE e.seq IN (SELECT seq FROM min_gap_sample)
)
SELECT seq, exchange_id, symbol, timestamp,
       max(net) AS max_net_bps, min(net) AS min_net_bps, arg_max(net, row_no) AS end_net_bps,
       arg_min(at_timestamp - timestamp, (-net, row_no)) / 60000 AS time_to_max_minutes,
       arg_min(at_timestamp - timestamp, (net, row_no)) / 60000 AS time_to_min_minutes,
       arg_min(at_seq, (-net, row_no)) AS max_seq, arg_min(at_seq, (net, row_no)) AS min_seq,
       arg_max(at_seq, row_no) AS end_seq, max(at_timestamp) AS end_timestamp,
       CASE WHEN max(net) >= 8 AND min(net) > -16 THEN 'safe_profit'
            WHEN max(net) < 0 THEN 'no_profit' ELSE 'neutral' END AS label
FROM paths
GROUP BY seq, exchange_id, symbol, timestamp
