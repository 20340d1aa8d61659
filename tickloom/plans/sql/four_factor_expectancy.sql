WITH cells AS (
    SELECT exchange_id, symbol, swap_trade_flow_1s AS swap_flow_bucket, swap_obi_l1 AS swap_obi_bucket,
           spot_trade_flow_1s AS spot_flow_bucket, spot_obi_l1 AS spot_obi_bucket,
           count(*) AS row_count, avg(bps) AS avg_return_bps, avg((bps > 11)::INT) AS win_rate,
           1 - win_rate AS loss_rate,
           avg(bps) FILTER (bps > 0) AS avg_win, avg(-bps) FILTER (bps <= 0) AS avg_loss,
           win_rate * avg_win - loss_rate * avg_loss AS expectancy_bps, expectancy_bps * sqrt(row_count) AS score
    FROM quintiles
    WHERE swap_flow_bucket + swap_obi_bucket + spot_flow_bucket + spot_obi_bucket IS NOT NULL
    GROUP BY 1, 2, 3, 4, 5, 6
)
SELECT exchange_id, symbol,
       (row_number() OVER (
           PARTITION BY exchange_id, symbol
           ORDER BY round(score, 6) DESC, swap_flow_bucket, swap_obi_bucket, spot_flow_bucket, spot_obi_bucket
       ))::INT AS place,
       * EXCLUDE (exchange_id, symbol)
FROM cells
WHERE score IS NOT NULL
QUALIFY place <= 10
