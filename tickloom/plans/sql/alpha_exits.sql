WITH entries AS (
    SELECT e.seq, e.exchange_id, e.symbol, e.timestamp, rule_name, split_part(rule_name, '_', 2) AS side,
           if(rule_name LIKE 'taker%', 0.1, 1)::DOUBLE AS qty,
           coalesce(profit_target, if(rule_name LIKE 'taker%', 100, 120)) AS profit_target, entry_price, row_no
    FROM alpha_entry_signals e JOIN quotes USING (seq)
), path AS (
    SELECT q.*, taker_alpha FROM quotes q JOIN alpha_scores USING (seq)
), touches AS (
    SELECT e.seq, e.rule_name, p.seq AS exit_seq, p.timestamp AS exit_timestamp, p.timestamp - e.timestamp AS hold_ms,
           if(side = 'long', p.best_bid, p.best_ask) AS exit_price,
           if(side = 'long', exit_price - entry_price, entry_price - exit_price) * qty AS gross_pnl_usd,
           CASE WHEN gross_pnl_usd >= profit_target THEN 'take_profit'
                WHEN rule_name LIKE 'taker%' AND gross_pnl_usd <= -25 THEN 'stop_loss'
                WHEN rule_name = 'taker_long' AND taker_alpha < 40 THEN 'alpha_decay' END AS reason
    FROM entries e JOIN path p ON p.exchange_id = e.exchange_id AND p.symbol = e.symbol AND p.row_no > e.row_no
    WHERE reason IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY e.seq, e.rule_name ORDER BY p.row_no) = 1
)
SELECT e.* EXCLUDE (row_no), exit_seq, exit_timestamp, hold_ms, exit_price, reason, gross_pnl_usd,
       gross_pnl_usd - (entry_price + exit_price) * qty * 0.0005 AS net_pnl_usd
FROM entries e LEFT JOIN touches USING (seq, rule_name)
