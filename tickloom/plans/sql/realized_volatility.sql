WITH squares AS (
    SELECT exchange_id, symbol, bar_end AS timestamp,
           ln(last_mid / lag(last_mid) OVER (PARTITION BY exchange_id, symbol ORDER BY bar_end)) ** 2 AS square
    FROM last_price_bars
    WHERE mkt_type = 'swap'
), bars AS (
    SELECT exchange_id, symbol, timestamp,
           if(count(square) OVER m1 >= 59, 10000 * sqrt(sum(square) OVER m1), NULL) AS realized_vol_bps_1m,
           if(count(square) OVER m5 >= 294, 10000 * sqrt(sum(square) OVER m5), NULL) AS realized_vol_bps_5m,
           if(count(square) OVER m15 >= 882, 10000 * sqrt(sum(square) OVER m15), NULL) AS realized_vol_bps_15m,
           if(count(square) OVER m60 >= 3528, 10000 * sqrt(sum(square) OVER m60), NULL) AS realized_vol_bps_60m
    FROM squares
    WINDOW m1 AS (PARTITION BY exchange_id, symbol ORDER BY timestamp RANGE 59999 PRECEDING),
           m5 AS (PARTITION BY exchange_id, symbol ORDER BY timestamp RANGE 299999 PRECEDING),
           m15 AS (PARTITION BY exchange_id, symbol ORDER BY timestamp RANGE 899999 PRECEDING),
           m60 AS (PARTITION BY exchange_id, symbol ORDER BY timestamp RANGE 3599999 PRECEDING)
)
SELECT q.seq, q.exchange_id, q.symbol, q.timestamp,
       realized_vol_bps_1m, realized_vol_bps_5m, realized_vol_bps_15m, realized_vol_bps_60m
FROM swap_quotes q ASOF LEFT JOIN bars USING (exchange_id, symbol, timestamp)
