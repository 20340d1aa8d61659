WITH selected AS (
    SELECT seq, 'threshold' AS rule_name FROM threshold_signals
    UNION ALL SELECT seq, 'edge' FROM edge_signals
    UNION ALL SELECT seq, 'momentum_long' FROM maker_features WHERE signal_long = 1
    UNION ALL SELECT seq, 'momentum_short' FROM maker_features WHERE signal_short = -1
)
SELECT exchange_id, symbol, rule_name, count(*) AS row_count, avg(forward_bps_1s) AS avg_return_bps,
       median(forward_bps_1s) AS median_return_bps, stddev_samp(forward_bps_1s) AS std_return_bps,
       avg(forward_bps_1s) * sqrt(count(*)) AS score
FROM selected JOIN forward_returns USING (seq)
GROUP BY ALL
