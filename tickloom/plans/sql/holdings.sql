-- The cash and inventory that the instrument's fills have built up by each quote. Each total is summed only once, as
-- summing it again in another order would turn a flat stretch of equity into tiny gains and losses.
WITH totals AS (
    SELECT exchange_id, symbol, timestamp,
           sum(sum(if(side = 'buy', -price * amount * 1.0005, price * amount * 0.9995))) OVER instrument AS cash,
           sum(sum(if(side = 'buy', amount, -amount))) OVER instrument AS inventory
    FROM executions
    GROUP BY exchange_id, symbol, timestamp
    WINDOW instrument AS (PARTITION BY exchange_id, symbol ORDER BY timestamp)
)
SELECT seq, coalesce(cash, 0) AS cash, coalesce(inventory, 0) AS inventory
FROM quotes ASOF LEFT JOIN totals USING (exchange_id, symbol, timestamp)
