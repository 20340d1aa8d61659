WITH extremes AS (
    SELECT *,
           greatest(max(mid_price) OVER earlier, max(mid_price) OVER tied_before) AS past_high,
           least(min(mid_price) OVER earlier, min(mid_price) OVER tied_before) AS past_low,
           greatest(max(mid_price) OVER later, max(mid_price) OVER tied_after) AS future_high,
           least(min(mid_price) OVER later, min(mid_price) OVER tied_after) AS future_low
    FROM swap_quotes
    WINDOW earlier AS (PARTITION BY exchange_id, symbol ORDER BY timestamp
                    RANGE BETWEEN 300000 PRECEDING AND 1 PRECEDING),
           later AS (PARTITION BY exchange_id, symbol ORDER BY timestamp
                           RANGE BETWEEN 1 FOLLOWING AND 300000 FOLLOWING),
           tied_before AS (PARTITION BY exchange_id, symbol, timestamp ORDER BY seq),
           tied_after AS (PARTITION BY exchange_id, symbol, timestamp ORDER BY seq DESC)
)
SELECT seq, exchange_id, symbol, timestamp,
       (past_high - past_low) / mid_price * 10000 AS past_range_bps_5m,
       (future_high / mid_price - 1) * 10000 AS future_up_bps_5m,
       (mid_price / future_low - 1) * 10000 AS future_down_bps_5m,
       greatest(future_up_bps_5m, future_down_bps_5m) AS future_move_bps_5m,
       (future_move_bps_5m >= 12)::INT AS volatility_trigger
FROM extremes
