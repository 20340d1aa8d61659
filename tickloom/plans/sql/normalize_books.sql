SELECT payload_id, exchange_id, symbol, mkt_type,
       try_cast(regexp_extract(coalesce(doc ->> 'timestamp', local_timestamp::TEXT), '^-?\d+$') AS BIGINT) AS timestamp,
       local_timestamp,
       try_cast(regexp_extract(CASE WHEN exchange_id <> 'karst' THEN doc ->> 'nonce'
                                    WHEN mkt_type = 'spot' THEN '0'
                                    ELSE coalesce(doc ->> 'nonce', '0') END, '^-?\d+$') AS BIGINT) AS nonce,
       [try_cast(level ->> 0 AS DOUBLE) FOR level IN (doc -> '$.bids[*]')[1:20]] AS bid_prices,
       [try_cast(level ->> 1 AS DOUBLE) FOR level IN (doc -> '$.bids[*]')[1:20]] AS bid_volumes,
       [try_cast(level ->> 0 AS DOUBLE) FOR level IN (doc -> '$.asks[*]')[1:20]] AS ask_prices,
       [try_cast(level ->> 1 AS DOUBLE) FOR level IN (doc -> '$.asks[*]')[1:20]] AS ask_volumes,
       if(mkt_type = 'spot', bid_prices[1], NULL) AS bid_price,
       if(mkt_type = 'spot', bid_volumes[1], NULL) AS bid_volume,
       if(mkt_type = 'spot', ask_prices[1], NULL) AS ask_price,
       if(mkt_type = 'spot', ask_volumes[1], NULL) AS ask_volume
FROM payload_documents
WHERE channel = 'orderbook' AND json_type(doc, 'bids') = 'ARRAY' AND json_type(doc, 'asks') = 'ARRAY'
  AND timestamp IS NOT NULL AND nonce IS NOT NULL
  AND list_count(bid_prices || bid_volumes || ask_prices || ask_volumes) = 2 * (len(bid_prices) + len(ask_prices))
  AND (mkt_type = 'swap' OR bid_price + ask_price IS NOT NULL)
