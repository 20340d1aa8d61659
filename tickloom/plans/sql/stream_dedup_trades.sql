SELECT msg_id, doc ->> 'exchange_id' AS exchange_id, doc ->> 'symbol' AS symbol, doc ->> 'mkt_type' AS mkt_type,
       doc ->> 'trade_id' AS trade_id, (doc ->> 'timestamp')::BIGINT AS timestamp, doc ->> 'side' AS side,
       (doc ->> 'price')::DOUBLE AS price, (doc ->> 'amount')::DOUBLE AS amount
FROM valid_messages
WHERE target_table IN ('trades_spot', 'trades_swap')
QUALIFY msg_id = min(msg_id) OVER (PARTITION BY exchange_id, symbol, mkt_type, trade_id)
