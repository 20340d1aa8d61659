-- For every quote and width, the last bars of its instrument that have ended.
WITH widths AS (
    SELECT seq, exchange_id, symbol, width_s, timestamp AS bar_end
    FROM quotes, (VALUES (1), (2), (10), (30), (60), (120)) widths(width_s)
)
SELECT q.seq, q.width_s, o.ofi,
       w.signed_turnover AS swap_flow, w.signed_amount AS swap_amount, w.turnover, w.trade_count,
       s.signed_turnover AS spot_flow, s.signed_amount AS spot_amount
FROM widths q
ASOF LEFT JOIN (FROM book_ofi_bars WHERE mkt_type = 'swap') o USING (exchange_id, symbol, width_s, bar_end)
ASOF LEFT JOIN (FROM trade_flow_bars WHERE mkt_type = 'swap') w USING (exchange_id, symbol, width_s, bar_end)
ASOF LEFT JOIN (FROM trade_flow_bars WHERE mkt_type = 'spot') s USING (exchange_id, symbol, width_s, bar_end)
