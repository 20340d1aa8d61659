WITH horizons AS (
    SELECT q.*, minutes, timestamp - minutes * 60000 AS past
    FROM swap_quotes q, (VALUES (1), (5), (15), (60)) horizons(minutes)
), changes AS (
    SELECT q.seq, q.exchange_id, q.symbol, q.timestamp, minutes, (q.mid_price / p.mid_price - 1) * 10000 AS bps
    FROM horizons q
    ASOF LEFT JOIN (FROM swap_quotes WHERE is_last) p
        ON p.exchange_id = q.exchange_id AND p.symbol = q.symbol AND p.timestamp <= q.past
)
SELECT seq, exchange_id, symbol, timestamp,
       max(bps) FILTER (minutes = 1) AS return_bps_1m,
       max(bps) FILTER (minutes = 5) AS return_bps_5m,
       max(bps) FILTER (minutes = 15) AS return_bps_15m,
       max(bps) FILTER (minutes = 60) AS return_bps_60m,
       abs(return_bps_1m) AS abs_return_bps_1m,
       abs(return_bps_5m) AS abs_return_bps_5m,
       abs(return_bps_15m) AS abs_return_bps_15m,
       abs(return_bps_60m) AS abs_return_bps_60m
FROM changes
GROUP BY seq, exchange_id, symbol, timestamp
