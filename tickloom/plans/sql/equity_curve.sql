WITH marked AS (
    SELECT seq, exchange_id, symbol, timestamp, cash, inventory, 100000 + cash + inventory * mid_price AS equity
    FROM swap_quotes JOIN holdings USING (seq) SEMI JOIN executions USING (exchange_id, symbol)
)
SELECT *, max(equity) OVER (PARTITION BY exchange_id, symbol ORDER BY timestamp, seq) AS peak_equity,
       (peak_equity - equity) / nullif(peak_equity, 0) AS drawdown
FROM marked
