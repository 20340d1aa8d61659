SELECT event_id, account_id, epoch_ms(timestamp) AS ts, e.fill.id AS fill_id, e.fill.order_id, '' AS client_order_id,
       exchange_id, symbol, 'swap' AS mkt_type, e.fill.side, e.fill.price, e.fill.amount, e.fill.cost,
       e.fill.fee.cost AS fee_cost, e.fill.fee.currency AS fee_currency, e.fill.taker_or_maker AS liquidity,
       e.fill.id AS trade_id
FROM executor_events e
WHERE kind = 'fill' AND e.fill.id IS NOT NULL
