-- Each fill with a positive price and amount, once.
SELECT event_id, account_id, exchange_id, split_part(symbol, ':', 1) AS symbol, timestamp,
       e.fill.order_id, e.fill.side, e.fill.price, e.fill.amount, e.fill.fee.cost AS fee_cost
FROM executor_events e
WHERE kind = 'fill' AND e.fill.id IS NOT NULL AND e.fill.price > 0 AND e.fill.amount > 0
QUALIFY event_id = min(event_id) OVER (PARTITION BY account_id, e.fill.id)
