WITH RECURSIVE chosen AS (
    SELECT exchange_id, symbol, min({timestamp: timestamp, seq: seq, exit_timestamp: exit_timestamp}) AS trade
    FROM first_touch_exits
    GROUP BY ALL
    UNION ALL
    SELECT exchange_id, symbol, min({timestamp: e.timestamp, seq: e.seq, exit_timestamp: e.exit_timestamp})
    FROM chosen c JOIN first_touch_exits e USING (exchange_id, symbol)
    WHERE e.timestamp >= c.trade.exit_timestamp + 1000
    GROUP BY ALL
)
SELECT seq, exchange_id, symbol, timestamp, row_number() OVER instrument - 1 AS trade_no, exit_timestamp, reason,
       gross_bps, net_bps, sum(net_bps) OVER instrument AS total_net_bps
FROM first_touch_exits
WHERE exit_timestamp IS NOT NULL AND seq IN (SELECT trade.seq FROM chosen)
WINDOW instrument AS (PARTITION BY exchange_id, symbol ORDER BY timestamp, seq)
