-- An entry leaves its list once it, and all before it, are over three seconds older than some message after them.
WITH events AS (
    SELECT msg_id, exchange_id, symbol, i.target_table, timestamp, main_value
    FROM stream_ingest i JOIN valid_messages USING (msg_id)
    WHERE i.target_table NOT IN ('funding_rate_swap', 'liquidations_swap')
      AND (i.target_table NOT LIKE 'orderbook%'
           OR main_value > 0 AND (doc ->> '$.ask_prices[0]')::DOUBLE > 0
              AND (doc ->> '$.bid_volumes[0]')::DOUBLE > 0 AND (doc ->> '$.ask_volumes[0]')::DOUBLE > 0)
), aged AS (
    SELECT *, max(timestamp) OVER (PARTITION BY exchange_id, symbol, target_table ORDER BY msg_id DESC)
              - timestamp AS age
    FROM events
), kept AS (
    FROM aged QUALIFY min(age) OVER (PARTITION BY exchange_id, symbol, target_table ORDER BY msg_id) <= 3000
)
SELECT msg_id, exchange_id, symbol, target_table,
       row_number() OVER (PARTITION BY exchange_id, symbol, target_table ORDER BY msg_id) - 1 AS entry_no,
       timestamp, main_value
FROM kept
