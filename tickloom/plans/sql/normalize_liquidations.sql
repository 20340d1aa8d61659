SELECT payload_id, item_no, exchange_id, symbol,
       try_cast(regexp_extract(item ->> '$.info.T', '^-?\d+$') AS BIGINT) AS timestamp,
       local_timestamp,
       try_cast(item ->> '$.info.p' AS DOUBLE) AS price,
       try_cast(item ->> '$.info.q' AS DOUBLE) AS amount,
       item ->> '$.info.S' AS side,
       item ->> '$.info.f' AS time_in_force,
       item ->> '$.info.X' AS order_status
FROM payload_items
WHERE channel = 'liquidations'
QUALIFY bool_and(timestamp + price + amount IS NOT NULL AND side || time_in_force || order_status IS NOT NULL)
    OVER (PARTITION BY payload_id)
