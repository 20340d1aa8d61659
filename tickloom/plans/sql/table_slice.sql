SELECT if(mkt_type = 'swap', 'time', 'id') AS range_kind, seq, exchange_id, symbol, mkt_type, timestamp, trade_id, side,
       price, amount
FROM trades
WHERE exchange_id = 'basalt' AND symbol = 'BTC/USDT' AND CASE mkt_type
    WHEN 'swap' THEN epoch_ms(timestamp)::DATE = DATE '2025-03-06'
    WHEN 'spot' THEN regexp_full_match(trade_id, '[0-9]{1,18}')
                     AND try_cast(trade_id AS BIGINT) BETWEEN 192500000000 AND 1660000000000 END
