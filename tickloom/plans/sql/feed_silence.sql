SELECT feed, exchange_id, symbol, mkt_type,
       lag(local_timestamp) OVER (PARTITION BY feed, exchange_id, symbol, mkt_type ORDER BY local_timestamp)
           AS silent_from,
       local_timestamp AS silent_until, silent_until - silent_from AS silence_ms, silence_ms > 120000 AS unhealthy
FROM feed_rows
JOIN (VALUES ('orderbook', 60000), ('trades', 60000), ('mark_price', 120000), ('funding_rate', 600000))
    timeouts(feed, timeout_ms) USING (feed)
QUALIFY silence_ms > timeout_ms
