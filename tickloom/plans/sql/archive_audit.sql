WITH official AS (
    FROM official_trades
    QUALIFY line_id = min(line_id) OVER (PARTITION BY exchange_id, symbol, mkt_type, archive_date, trade_id)
), days AS (
    SELECT exchange_id, symbol, mkt_type, archive_date,
           min(try_cast(trade_id AS BIGINT)) AS first_id, max(try_cast(trade_id AS BIGINT)) AS last_id
    FROM official
    GROUP BY ALL
), stored AS (
    FROM trades JOIN days USING (exchange_id, symbol, mkt_type)
    WHERE if(mkt_type = 'spot', try_cast(regexp_extract(trade_id, '^-?\d+$') AS BIGINT) BETWEEN first_id AND last_id,
             epoch_ms(timestamp)::DATE = archive_date)
)
SELECT exchange_id, symbol, mkt_type, archive_date,
       count(DISTINCT o.trade_id) AS official_rows,
       count(s.seq) AS stored_rows,
       count(*) FILTER (s.seq IS NULL) AS missing_ids,
       count(DISTINCT s.trade_id) FILTER (o.line_id IS NULL) AS extra_ids,
       count(s.seq) - count(DISTINCT s.trade_id) AS repeated_rows,
       count(DISTINCT o.trade_id) FILTER (s.seq IS NOT NULL AND (
           round(s.price, 8) = round(o.price, 8) AND round(s.amount, 8) = round(o.amount, 8)
       ) IS NOT TRUE) AS mismatched_ids,
       missing_ids = 0 AND official_rows = stored_rows AS passed
FROM official o FULL JOIN stored s USING (exchange_id, symbol, mkt_type, archive_date, trade_id)
GROUP BY 1, 2, 3, 4
