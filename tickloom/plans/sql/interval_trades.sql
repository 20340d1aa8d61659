WITH intervals AS (
    SELECT *, lead(timestamp) OVER (PARTITION BY exchange_id, symbol, mkt_type ORDER BY row_no) AS next_timestamp
    FROM quotes
    QUALIFY next_timestamp IS NOT NULL
)
SELECT q.seq, q.exchange_id, q.symbol, q.mkt_type, q.timestamp, q.next_timestamp,
       count(t.seq) AS trade_count, min(t.price) AS min_price, max(t.price) AS max_price,
       min(t.timestamp) AS first_trade_timestamp,
       count(*) FILTER (t.price <= q.best_bid - 2.5) > 0 AS bid_crossed,
       count(*) FILTER (t.price >= q.best_ask + 2.5) > 0 AS ask_crossed
FROM intervals q
LEFT JOIN valid_trades t
    ON t.exchange_id = q.exchange_id AND t.symbol = q.symbol AND t.mkt_type = q.mkt_type
    AND t.timestamp BETWEEN q.timestamp AND q.next_timestamp
GROUP BY ALL
