WITH all_rows AS (
    SELECT feed, exchange_id, symbol, mkt_type, timestamp, trade_id, false AS is_ingested FROM feed_rows
    UNION ALL
    SELECT i.target_table[:-6], exchange_id, symbol, i.target_table[-4:], timestamp,
           CASE i.target_table WHEN 'trades_spot' THEN (doc ->> 'trade_id')::BIGINT::TEXT
                               WHEN 'trades_swap' THEN doc ->> 'trade_id' END,
           true
    FROM stream_ingest i JOIN valid_messages USING (msg_id)
), numbered AS (
    SELECT *, if(regexp_full_match(trade_id, '[0-9]{1,18}'), try_cast(trade_id AS BIGINT), NULL) AS number FROM all_rows
)
SELECT feed, exchange_id, symbol, mkt_type, epoch_ms(timestamp)::DATE AS store_date, count(*) AS row_count,
       count(*) FILTER (is_ingested) AS ingested_rows, min(timestamp) AS first_timestamp,
       max(timestamp) AS last_timestamp, min(number) AS min_trade_id, max(number) AS max_trade_id
FROM numbered
GROUP BY ALL
