WITH repaired AS (
    SELECT feed, exchange_id, symbol, mkt_type, timestamp, NULL AS archive_date FROM feed_rows WHERE is_exported
    UNION ALL
    SELECT 'trades', exchange_id, symbol, mkt_type, timestamp, archive_date FROM trade_gap_repair
    WHERE price > 0 AND amount > 0
    UNION ALL
    SELECT 'mark_price', exchange_id, symbol, mkt_type, timestamp, archive_date FROM mark_price_gap_repair
)
SELECT feed, exchange_id, symbol, mkt_type, today - if(exchange_id = 'opal', 2, 1) AS lake_date, count(*) AS row_count,
       count(archive_date) AS patched_rows, min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
FROM repaired, (SELECT epoch_ms(max(timestamp))::DATE AS today FROM trades)
WHERE epoch_ms(timestamp)::DATE = lake_date AND coalesce(archive_date, lake_date) = lake_date
GROUP BY ALL
