SELECT feed, mkt_type, exchange_id, count(*) AS row_count, min(timestamp) AS min_timestamp,
       max(timestamp) AS max_timestamp,
       min(try_cast(regexp_extract(trade_id, '^[0-9]{1,18}$') AS BIGINT)) AS min_trade_id,
       max(try_cast(regexp_extract(trade_id, '^[0-9]{1,18}$') AS BIGINT)) AS max_trade_id
FROM feed_rows
GROUP BY ALL
