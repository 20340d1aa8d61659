SELECT seq, exchange_id, symbol, timestamp,
       (lead(mid_price, 10) OVER instrument / mid_price - 1) * 10000 AS forward_bps_1s,
       (lead(mid_price, 20) OVER instrument / mid_price - 1) * 10000 AS forward_bps_2s,
       (lead(mid_price, 30) OVER instrument / mid_price - 1) * 10000 AS forward_bps_3s,
       (lead(mid_price, 40) OVER instrument / mid_price - 1) * 10000 AS forward_bps_4s,
       (lead(mid_price, 50) OVER instrument / mid_price - 1) * 10000 AS forward_bps_5s
FROM swap_quotes
WINDOW instrument AS (PARTITION BY exchange_id, symbol ORDER BY row_no)
