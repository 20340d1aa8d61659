-- The rows of all six feeds, each with its main value and whether the lake takes it.
SELECT 'orderbook' AS feed, exchange_id, symbol, mkt_type, timestamp, local_timestamp,
       (bid_prices[1] + ask_prices[1]) / 2 AS value, NULL AS trade_id, true AS is_exported
FROM orderbook
UNION ALL
SELECT 'trades', exchange_id, symbol, mkt_type, timestamp, local_timestamp, amount, trade_id, price > 0 AND amount > 0
FROM trades
UNION ALL
SELECT 'mark_price', exchange_id, symbol, mkt_type, timestamp, local_timestamp, mark_price, NULL, true
FROM mark_price
UNION ALL
SELECT 'open_interest', exchange_id, symbol, mkt_type, timestamp, local_timestamp, open_interest_amount, NULL, true
FROM open_interest
UNION ALL
SELECT 'funding_rate', exchange_id, symbol, mkt_type, timestamp, local_timestamp, funding_rate, NULL, true
FROM funding_rate
UNION ALL
SELECT 'liquidations', exchange_id, symbol, mkt_type, timestamp, local_timestamp, amount, NULL, true
FROM liquidations
