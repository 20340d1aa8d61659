SELECT msg_id, target_table, doc ->> 'exchange_id' AS exchange_id, doc ->> 'symbol' AS symbol,
       (doc ->> 'timestamp')::BIGINT AS timestamp,
       coalesce((doc ->> 'local_timestamp')::BIGINT, published_ms) AS local_timestamp,
       (doc ->> CASE target_table[:-6] WHEN 'orderbook' THEN '$.bid_prices[0]'
                                       WHEN 'mark_price' THEN '$.mark_price'
                                       WHEN 'open_interest' THEN '$.open_interest_amount'
                                       WHEN 'funding_rate' THEN '$.funding_rate'
                                       ELSE '$.price' END)::DOUBLE AS main_value
FROM valid_messages
