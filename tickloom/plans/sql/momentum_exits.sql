WITH path AS (
    SELECT m.*, row_no FROM maker_features m JOIN swap_quotes USING (seq)
), entries AS (
    SELECT e.*, row_no FROM momentum_entries e JOIN swap_quotes USING (seq)
), touches AS (
    SELECT e.seq, p.seq AS exit_seq, p.timestamp AS exit_timestamp, p.timestamp - e.timestamp AS hold_ms,
           if(side = 'long', best_bid, best_ask) AS exit_price,
           (exit_price - entry_price) / nullif(entry_price, 0) * if(side = 'long', 10000, -10000) AS gross_bps,
           CASE WHEN gross_bps <= -15 THEN 'stop_loss'
                WHEN gross_bps >= 40 THEN 'take_profit'
                WHEN p.row_no - e.row_no >= 30 AND gross_bps >= 8
                     AND if(side = 'long', swap_ofi_1s < -25, swap_ofi_1s > 25) THEN 'flow_reversal' END AS reason
    FROM entries e JOIN path p ON p.exchange_id = e.exchange_id AND p.symbol = e.symbol AND p.row_no > e.row_no
    WHERE reason IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY e.seq ORDER BY p.row_no) = 1
)
SELECT seq, exchange_id, symbol, timestamp, side, entry_price, exit_seq, exit_timestamp, hold_ms, exit_price, reason,
       gross_bps, gross_bps - 6 AS net_bps
FROM entries LEFT JOIN touches USING (seq)
