WITH cells AS (
    SELECT exchange_id, symbol, swap_trade_flow_1s AS flow_bucket, swap_obi_l5 AS obi_bucket,
           count(*) AS row_count, avg(bps) AS avg_return_bps, avg((bps > 0)::INT) AS win_rate,
           1 - win_rate AS loss_rate,
           avg(bps) FILTER (bps > 0) AS avg_win, avg(-bps) FILTER (bps <= 0) AS avg_loss,
           win_rate * avg_win - loss_rate * avg_loss AS expectancy_bps, expectancy_bps * ln(row_count) AS score
    FROM quintiles
    WHERE flow_bucket + obi_bucket IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
SELECT exchange_id, symbol, flow_bucket, obi_bucket,
       (row_number() OVER (PARTITION BY exchange_id, symbol ORDER BY round(score, 6) DESC, flow_bucket,
           obi_bucket))::INT
           AS place,
       * EXCLUDE (exchange_id, symbol, flow_bucket, obi_bucket)
FROM cells
WHERE score IS NOT NULL
