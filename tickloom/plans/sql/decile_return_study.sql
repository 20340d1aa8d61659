SELECT exchange_id, symbol, feature, bucket, count(*) AS row_count, avg(forward_return_bps) AS avg_return_bps,
       min(value) AS min_value, max(value) AS max_value
FROM quantile_buckets
WHERE buckets = 10 AND regexp_matches(feature, '_obi_|_flow_1s')
GROUP BY ALL
