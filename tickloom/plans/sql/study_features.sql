SELECT q.seq, q.exchange_id, q.symbol, q.timestamp, q.mid_price,
       q.obi_l1 AS swap_obi_l1, q.obi_l3 AS swap_obi_l3, q.obi_l5 AS swap_obi_l5,
       s.obi_l1 AS spot_obi_l1, s.obi_l3 AS spot_obi_l3, s.obi_l5 AS spot_obi_l5,
       b1.ofi AS swap_ob_ofi_1s, b2.ofi AS swap_ob_ofi_2s,
       b1.swap_flow AS swap_trade_flow_1s, b2.swap_flow AS swap_trade_flow_2s,
       b1.spot_flow AS spot_trade_flow_1s, b2.spot_flow AS spot_trade_flow_2s,
       (lead(q.mid_price, 10) OVER (PARTITION BY q.exchange_id, q.symbol ORDER BY q.row_no) / q.mid_price - 1) * 10000
           AS forward_return_bps
FROM swap_quotes q
ASOF LEFT JOIN last_spot_quotes s USING (exchange_id, symbol, timestamp)
JOIN ended_bars b1 ON b1.seq = q.seq AND b1.width_s = 1
JOIN ended_bars b2 ON b2.seq = q.seq AND b2.width_s = 2
WHERE b1.swap_flow IS NOT NULL AND b1.ofi IS NOT NULL AND s.obi_l1 IS NOT NULL
