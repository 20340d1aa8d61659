WITH records AS (
    SELECT 'orderbook' AS feed, exchange_id, symbol, mkt_type, timestamp, (bid_prices[1] + ask_prices[1]) / 2 AS value,
           true AS is_exported
    FROM normalize_books
    UNION ALL
    SELECT 'trades', exchange_id, symbol, mkt_type, timestamp, amount, price > 0 AND amount > 0 FROM normalize_trades
    UNION ALL
    SELECT feed, exchange_id, symbol, mkt_type, timestamp, coalesce(mark_price, open_interest_amount, funding_rate),
           true
    FROM normalize_derivatives WHERE mkt_type = 'swap'
    UNION ALL
    SELECT 'liquidations', l.exchange_id, l.symbol, mkt_type, timestamp, amount, true
    FROM normalize_liquidations l JOIN venue_payloads USING (payload_id) WHERE mkt_type = 'swap'
)
SELECT feed, exchange_id, symbol, mkt_type, epoch_ms(timestamp)::DATE AS lake_date, count(*) AS stored_rows,
       count(*) FILTER (is_exported) AS row_count, min(timestamp) FILTER (is_exported) AS first_timestamp,
       max(timestamp) FILTER (is_exported) AS last_timestamp, sum(abs(value)) FILTER (is_exported) AS value_sum
FROM records
GROUP BY ALL
