SELECT seq, exchange_id, symbol, timestamp, cut_timestamp,
       CASE WHEN past_range_bps_5m >= 12 THEN 'active'
            WHEN timestamp >= cut_timestamp THEN 'test'
            WHEN timestamp < cut_timestamp - 300000 THEN 'train'
            ELSE 'purged' END AS split,
       volatility_trigger
FROM training_set,
     (SELECT list_sort(list(timestamp))[floor(0.8 * count(*))::BIGINT + 1] AS cut_timestamp FROM training_set)
