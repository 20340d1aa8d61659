WITH usable AS (
    FROM rolling_hour_stats
    QUALIFY timestamp >= min(timestamp) OVER (PARTITION BY exchange_id, symbol) + 3600000 AND cv_zscore IS NOT NULL
)
SELECT exchange_id, symbol, count(*) AS row_count,
       list_sort(list(cv_1h))[round((count(*) - 1) * 0.1)::BIGINT + 1] AS low_vol_threshold,
       list_sort(list(cv_1h))[round((count(*) - 1) * 0.9)::BIGINT + 1] AS high_vol_threshold,
       list_sort(list(cv_zscore))[round((count(*) - 1) * 0.9)::BIGINT + 1] AS z_high_threshold
FROM usable
GROUP BY exchange_id, symbol
