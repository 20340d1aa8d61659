WITH dated AS (
    SELECT *, (SELECT epoch_ms(max(timestamp))::DATE FROM trades) - if(exchange_id = 'opal', 2, 1) AS target
    FROM daily_consolidate
)
SELECT feed, exchange_id, symbol, mkt_type, lake_date, if(lake_date = target, 1, 2) AS run_no, row_count,
       first_timestamp, last_timestamp, value_sum
FROM dated
WHERE lake_date <= target
