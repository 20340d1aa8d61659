SELECT q.exchange_id, q.symbol, floor(obi_l1 * 10)::INT AS bucket, floor(obi_l1 * 10) / 10 AS obi_bucket,
       count(*) AS row_count, avg(forward_bps_1s) AS avg_return_bps
FROM swap_quotes q JOIN forward_returns USING (seq)
GROUP BY ALL
