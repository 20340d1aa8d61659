WITH RECURSIVE candidates AS MATERIALIZED (
    SELECT row_number() OVER () AS candidate, exchange_id, symbol, horizon_ms, place, COLUMNS('_raw$')
    FROM horizon_sweep
), entries AS MATERIALIZED (
    SELECT candidate, seq, timestamp
    FROM candidates JOIN study_features USING (exchange_id, symbol)
    WHERE swap_obi_l1 >= swap_obi_l1_raw AND spot_obi_l1 > spot_obi_l1_raw
      AND swap_ob_ofi_1s >= swap_ob_ofi_1s_raw AND swap_ob_ofi_2s >= swap_ob_ofi_2s_raw
      AND swap_trade_flow_1s >= swap_trade_flow_1s_raw AND swap_trade_flow_2s >= swap_trade_flow_2s_raw
      AND spot_trade_flow_1s >= spot_trade_flow_1s_raw AND spot_trade_flow_2s >= spot_trade_flow_2s_raw
), touches AS MATERIALIZED (
    SELECT e.seq, p.timestamp AS exit_timestamp, (p.mid_price / e.mid_price - 1) * 10000 AS gross_bps,
           (p.mid_price * 0.9998 / (e.mid_price * 1.0002) - 1) * 10000 AS net_bps,
           CASE WHEN net_bps >= 8 THEN 'take_profit'
                WHEN net_bps <= -6 THEN 'stop_loss'
                WHEN p.timestamp - e.timestamp >= 3000 THEN 'max_hold' END AS reason
    FROM (FROM swap_quotes SEMI JOIN entries USING (seq)) e
    JOIN swap_quotes p ON p.exchange_id = e.exchange_id AND p.symbol = e.symbol AND p.row_no > e.row_no
    WHERE reason IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY e.seq ORDER BY p.row_no) = 1
), offers AS MATERIALIZED (
    SELECT candidate, {timestamp: timestamp, seq: seq, exit_timestamp: exit_timestamp} AS trade
    FROM entries LEFT JOIN touches USING (seq)
), chosen AS (
    SELECT candidate, min(trade) AS trade FROM offers GROUP BY ALL
    UNION ALL
    SELECT candidate, min(o.trade)
    FROM chosen c JOIN offers o USING (candidate)
    WHERE o.trade.timestamp >= c.trade.exit_timestamp + 1000
    GROUP BY ALL
), reports AS (
    SELECT candidate, count(reason) AS trade_count, avg((net_bps > 0)::INT) AS win_rate,
           avg(gross_bps) AS avg_gross_bps, avg(net_bps) AS avg_net_bps,
           coalesce(sum(gross_bps), 0) AS total_gross_bps, coalesce(sum(net_bps), 0) AS total_net_bps,
           count(*) FILTER (reason = 'take_profit') AS take_profit_count,
           count(*) FILTER (reason = 'stop_loss') AS stop_loss_count,
           count(*) FILTER (reason = 'max_hold') AS max_hold_count
    FROM candidates LEFT JOIN chosen USING (candidate) LEFT JOIN touches ON touches.seq = trade.seq
    GROUP BY ALL
)
SELECT c.* EXCLUDE (candidate), (SELECT count(*) FROM entries e WHERE e.candidate = c.candidate) AS signal_count,
       r.* EXCLUDE (candidate)
FROM candidates c JOIN reports r ON r.candidate = c.candidate
