SELECT event_id, account_id, epoch_ms(timestamp) AS ts, ord.id AS order_id, ord.client_order_id, exchange_id, symbol,
       'swap' AS mkt_type, ord.side, if(ord.side = 'buy', 'long', 'short') AS position_side, ord.order_type, ord.status,
       CASE WHEN ord.price <> 0 THEN ord.price WHEN ord.average <> 0 THEN ord.average ELSE 0 END AS price,
       ord.amount, coalesce(ord.cost, 0) AS notional_usd, ord.reduce_only, '' AS signal_id, '' AS error
FROM executor_events
WHERE kind = 'order' AND ord.id IS NOT NULL
