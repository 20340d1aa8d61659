WITH RECURSIVE kept AS (
    SELECT exchange_id, symbol, mkt_type, min(row_no) AS row_no, min(timestamp) AS timestamp, 0::BIGINT AS sample_no
    FROM quotes
    GROUP BY ALL
    UNION ALL
    SELECT exchange_id, symbol, mkt_type, min(q.row_no), min(q.timestamp), k.sample_no + 1
    FROM kept k JOIN quotes q USING (exchange_id, symbol, mkt_type)
    WHERE q.timestamp >= k.timestamp + 60000
    GROUP BY ALL
)
SELECT seq, exchange_id, symbol, mkt_type, timestamp, sample_no
FROM kept JOIN quotes USING (exchange_id, symbol, mkt_type, timestamp, row_no)
