WITH moments AS (
    SELECT seq, exchange_id, symbol, timestamp,
           avg(best_bid) OVER last_hour AS mean_1h,
           var_pop(best_bid) OVER last_hour AS variance_1h,
           sqrt(variance_1h) AS std_1h,
           std_1h / mean_1h * 100 AS cv_1h
    FROM swap_quotes
    WINDOW last_hour AS (PARTITION BY exchange_id, symbol ORDER BY timestamp RANGE 3599999 PRECEDING)
)
SELECT *,
       CASE WHEN count(*) OVER recent = 100 AND stddev_pop(cv_1h) OVER recent >= 1e-9
            THEN (cv_1h - avg(cv_1h) OVER recent) / stddev_pop(cv_1h) OVER recent END AS cv_zscore
FROM moments
WINDOW recent AS (PARTITION BY exchange_id, symbol ORDER BY timestamp, seq ROWS 99 PRECEDING)
