SELECT v.*, r.* EXCLUDE (seq, exchange_id, symbol, timestamp),
       b10.swap_flow AS swap_trade_flow_10s, b30.swap_flow AS swap_trade_flow_30s,
       b60.swap_flow AS swap_trade_flow_60s, b120.swap_flow AS swap_trade_flow_120s,
       b10.turnover AS swap_trade_turnover_10s, b30.turnover AS swap_trade_turnover_30s,
       b60.turnover AS swap_trade_turnover_60s, b120.turnover AS swap_trade_turnover_120s,
       b10.trade_count AS swap_trade_count_10s, b30.trade_count AS swap_trade_count_30s,
       b60.trade_count AS swap_trade_count_60s, b120.trade_count AS swap_trade_count_120s,
       (b10.trade_count / 10) / (b120.trade_count / 120 + 1e-8) AS trade_count_acceleration,
       b10.ofi AS swap_ob_ofi_10s, b30.ofi AS swap_ob_ofi_30s, b60.ofi AS swap_ob_ofi_60s, b120.ofi AS swap_ob_ofi_120s,
       q.obi_l1 AS swap_obi_l1, q.obi_l5 AS swap_obi_l5, s.obi_l1 AS spot_obi_l1, s.obi_l5 AS spot_obi_l5,
       m.mark_price, o.open_interest_amount,
       q.micro_price AS micro_price_swap, q.mid_price AS mid_price_swap, s.mid_price AS mid_price_spot,
       q.spread AS spread_swap, q.best_bid, q.best_ask
FROM swap_quotes q
ASOF LEFT JOIN last_spot_quotes s USING (exchange_id, symbol, timestamp)
ASOF LEFT JOIN last_mark_prices m USING (exchange_id, symbol, timestamp)
ASOF LEFT JOIN last_open_interest o USING (exchange_id, symbol, timestamp)
JOIN realized_volatility v ON v.seq = q.seq
JOIN lagged_returns r ON r.seq = q.seq
JOIN ended_bars b10 ON b10.seq = q.seq AND b10.width_s = 10
JOIN ended_bars b30 ON b30.seq = q.seq AND b30.width_s = 30
JOIN ended_bars b60 ON b60.seq = q.seq AND b60.width_s = 60
JOIN ended_bars b120 ON b120.seq = q.seq AND b120.width_s = 120
