WITH RECURSIVE complete AS (
    SELECT *, row_number() OVER (PARTITION BY exchange_id, symbol ORDER BY timestamp, seq) AS row_no,
           max(timestamp) OVER (PARTITION BY exchange_id, symbol) AS last_timestamp
    FROM taker_features
    WHERE COLUMNS(*) IS NOT NULL
), kept AS (
    SELECT exchange_id, symbol, min(row_no) AS row_no, min(timestamp) AS timestamp FROM complete GROUP BY ALL
    UNION ALL
    SELECT exchange_id, symbol, min(c.row_no), min(c.timestamp)
    FROM kept k JOIN complete c USING (exchange_id, symbol)
    WHERE c.timestamp >= k.timestamp + 60000
    GROUP BY ALL
), samples AS (
    FROM complete SEMI JOIN kept USING (exchange_id, symbol, row_no) WHERE last_timestamp - timestamp >= 900000
), pairs AS (
    SELECT s.seq, s.mid_price_swap AS own_mid, p.mid_price_swap AS mid, p.seq AS at_seq, p.timestamp AS at_timestamp,
           p.row_no - s.row_no AS ahead, p.timestamp - s.timestamp AS delay,
           (p.best_bid / s.best_ask - 1) * 10000 - 8 AS net
    FROM samples s JOIN complete p USING (exchange_id, symbol)
    WHERE delay BETWEEN -300000 AND 900000
), moves AS (
    SELECT seq,
           (max(mid) FILTER (ahead <= 0) - min(mid) FILTER (ahead <= 0)) / own_mid * 10000 AS past_range_bps_5m,
           (max(mid) FILTER (ahead >= 0) / own_mid - 1) * 10000 AS future_up_bps_5m,
           (own_mid / min(mid) FILTER (ahead >= 0) - 1) * 10000 AS future_down_bps_5m,
           greatest(future_up_bps_5m, future_down_bps_5m) AS future_move_bps_5m,
           (future_move_bps_5m >= 12)::INT AS volatility_trigger
    FROM pairs
    WHERE delay <= 300000
    GROUP BY seq, own_mid
), excursions AS (
    SELECT seq, max(net) AS max_net_bps, min(net) AS min_net_bps, arg_max(net, ahead) AS end_net_bps,
           arg_min(delay, (-net, ahead)) / 60000 AS time_to_max_minutes,
           arg_min(delay, (net, ahead)) / 60000 AS time_to_min_minutes,
           arg_min(at_seq, (-net, ahead)) AS max_seq, arg_min(at_seq, (net, ahead)) AS min_seq,
           arg_max(at_seq, ahead) AS end_seq, max(at_timestamp) AS end_timestamp,
           CASE WHEN max(net) >= 8 AND min(net) > -16 THEN 'safe_profit'
                WHEN max(net) < 0 THEN 'no_profit' ELSE 'neutral' END AS label
    FROM pairs
    WHERE ahead > 0
    GROUP BY seq
)
SELECT * EXCLUDE (row_no, last_timestamp) FROM samples JOIN moves USING (seq) JOIN excursions USING (seq)
