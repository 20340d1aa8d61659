SELECT feed, exchange_id, symbol, mkt_type, epoch_ms(timestamp)::DATE AS lake_date, count(*) AS row_count,
       min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp, sum(abs(value)) AS value_sum
FROM feed_rows
WHERE is_exported
GROUP BY ALL
