WITH entries AS (
    SELECT *, best_ask AS entry_price, 2500 / best_ask AS qty FROM swap_quotes SEMI JOIN edge_signals USING (seq)
), touches AS (
    SELECT e.seq, p.seq AS exit_seq, p.timestamp AS exit_timestamp, p.timestamp - e.timestamp AS hold_ms,
           p.best_bid AS exit_price,
           (exit_price - entry_price) * qty - 0.0005 * (2500 + exit_price * qty) - 0.0006 * 2500 AS pnl_usd,
           pnl_usd / 2500 * 10000 AS pnl_bps,
           CASE WHEN pnl_bps <= -25 THEN 'stop_loss'
                WHEN pnl_bps >= 30 THEN 'take_profit'
                WHEN hold_ms >= 50000 THEN 'max_hold_timeout' END AS reason
    FROM entries e JOIN swap_quotes p ON p.exchange_id = e.exchange_id AND p.symbol = e.symbol AND p.row_no > e.row_no
    WHERE reason IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY e.seq ORDER BY p.row_no) = 1
)
SELECT seq, exchange_id, symbol, timestamp, entry_price, exit_seq, exit_timestamp, hold_ms, exit_price, reason,
       pnl_usd, pnl_bps
FROM entries LEFT JOIN touches USING (seq)
