WITH ranked AS (
    SELECT exchange_id, symbol, volatility_trigger = 1 AS positive, past_range_bps_5m >= 12 AS predicted,
           (rank() OVER ascending + count(*) OVER ascending) / 2 AS mean_rank,
           avg(volatility_trigger) OVER (PARTITION BY exchange_id, symbol ORDER BY past_range_bps_5m DESC) AS purity
    FROM range_and_move_labels
    WINDOW ascending AS (PARTITION BY exchange_id, symbol ORDER BY past_range_bps_5m)
)
SELECT exchange_id, symbol, count(*) AS row_count, count(*) FILTER (positive) AS positives,
       (avg(mean_rank) FILTER (positive) - (positives + 1) / 2) / nullif(row_count - positives, 0) AS roc_auc,
       avg(purity) FILTER (positive) AS average_precision,
       coalesce(avg(positive::INT) FILTER (predicted), 0) AS precision_rate,
       coalesce(avg(predicted::INT) FILTER (positive), 0) AS recall_rate,
       count(*) FILTER (predicted AND positive) AS true_positives,
       count(*) FILTER (predicted AND NOT positive) AS false_positives,
       count(*) FILTER (NOT predicted AND positive) AS false_negatives,
       count(*) FILTER (NOT predicted AND NOT positive) AS true_negatives
FROM ranked
GROUP BY exchange_id, symbol
