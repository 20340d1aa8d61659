SELECT c.* EXCLUDE (seq), count(*) AS row_count, avg(forward_return_bps) AS avg_return_bps,
       median(forward_return_bps) AS median_return_bps, stddev_samp(forward_return_bps) AS std_return_bps,
       avg(forward_return_bps) * sqrt(count(*)) AS score
FROM passed_combinations c JOIN study_features s ON s.seq = c.seq
GROUP BY ALL
HAVING count(*) >= 20
