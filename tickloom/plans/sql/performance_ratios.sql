WITH changes AS (
    SELECT *, equity / nullif(lag(equity) OVER (PARTITION BY exchange_id, symbol ORDER BY timestamp, seq), 0) - 1 AS r
    FROM equity_curve
)
SELECT exchange_id, symbol, count(r) AS return_count, avg(r) / stddev_pop(r) * sqrt(525600) AS sharpe,
       avg(r) / nullif(coalesce(stddev_pop(r) FILTER (r < 0), 1e-8), 0) * sqrt(525600) AS sortino,
       max(drawdown) AS max_drawdown
FROM changes
GROUP BY ALL
HAVING stddev_pop(r) > 0
