WITH entries AS (
    SELECT *, mid_price * 1.0002 AS entry_price FROM swap_quotes SEMI JOIN threshold_signals USING (seq)
), touches AS (
    SELECT e.seq, p.seq AS exit_seq, p.timestamp AS exit_timestamp, p.timestamp - e.timestamp AS hold_ms,
           p.mid_price * 0.9998 AS exit_price,
           (p.mid_price / e.mid_price - 1) * 10000 AS gross_bps,
           (exit_price / entry_price - 1) * 10000 AS net_bps,
           CASE WHEN net_bps >= 8 THEN 'take_profit'
                WHEN net_bps <= -6 THEN 'stop_loss'
                WHEN hold_ms >= 3000 THEN 'max_hold' END AS reason
    FROM entries e JOIN swap_quotes p ON p.exchange_id = e.exchange_id AND p.symbol = e.symbol AND p.row_no > e.row_no
    WHERE reason IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY e.seq ORDER BY p.row_no) = 1
)
SELECT seq, exchange_id, symbol, timestamp, entry_price, exit_seq, exit_timestamp, hold_ms, exit_price, reason,
       gross_bps, net_bps
FROM entries LEFT JOIN touches USING (seq)
