-- Every element of a trade payload but a venue's padding, and whether it is a sound trade.
SELECT payload_id, item_no, exchange_id, symbol, mkt_type,
       try_cast(regexp_extract(coalesce(item ->> 'timestamp', local_timestamp::TEXT), '^-?\d+$') AS BIGINT)
           AS timestamp,
       local_timestamp,
       item ->> 'id' AS trade_id,
       CASE exchange_id || ' ' || mkt_type
           WHEN 'basalt swap' THEN 0 WHEN 'karst swap' THEN try_cast(item ->> '$.info.seq' AS BIGINT) END
               AS trade_sequence,
       item ->> 'side' AS side,
       try_cast(item ->> 'price' AS DOUBLE) AS price,
       try_cast(item ->> 'amount' AS DOUBLE) AS amount,
       timestamp + price + amount IS NOT NULL AND trade_id || side IS NOT NULL
           AND (mkt_type = 'swap' OR regexp_full_match(trade_id, '-?\d+')) AS is_sound
FROM payload_items
WHERE channel = 'trades'
  AND NOT (exchange_id IN ('basalt', 'karst') AND mkt_type = 'swap'
           AND price + amount IS NOT NULL AND (price <= 0 OR amount <= 0))
