WITH gaps AS (
    SELECT exchange_id, mkt_type, local_timestamp, max(local_timestamp) OVER () AS latest,
           local_timestamp - lag(local_timestamp) OVER (PARTITION BY exchange_id, mkt_type ORDER BY local_timestamp)
               AS gap
    FROM (FROM orderbook UNION ALL BY NAME FROM trades)
), stretches AS (
    SELECT *,
           count(*) FILTER (gap > 120000) OVER (PARTITION BY exchange_id, mkt_type ORDER BY local_timestamp) AS stretch
    FROM gaps
)
SELECT exchange_id, mkt_type, min(local_timestamp) AS first_received, max(local_timestamp) AS last_received,
       count(*) AS message_count, max(latest) - last_received > 120000 AS went_silent
FROM stretches
GROUP BY exchange_id, mkt_type, stretch
