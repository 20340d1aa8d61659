SELECT seq, exchange_id, symbol, mkt_type, timestamp,
       CASE WHEN row_no < 100 THEN 1
            WHEN min(mid_price) OVER recent = max(mid_price) OVER recent THEN 0.001
            ELSE stddev_samp(mid_price) OVER recent END AS sigma,
       0.1 * sigma + 2 / 0.1 * ln(1 + 0.1 / 1.5) AS model_spread
FROM quotes
WINDOW recent AS (PARTITION BY exchange_id, symbol, mkt_type ORDER BY row_no ROWS 99 PRECEDING)
