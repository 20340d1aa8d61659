-- Every study row with every combination of rank thresholds that it passes.
SELECT r.seq, r.exchange_id, r.symbol,
       a.q::DOUBLE AS swap_obi_l1_q, b.q::DOUBLE AS spot_obi_l1_q,
       c.q::DOUBLE AS swap_ob_ofi_1s_q, d.q::DOUBLE AS swap_ob_ofi_2s_q,
       e.q::DOUBLE AS swap_trade_flow_1s_q, f.q::DOUBLE AS swap_trade_flow_2s_q,
       g.q::DOUBLE AS spot_trade_flow_1s_q, h.q::DOUBLE AS spot_trade_flow_2s_q
FROM quantile_ranks r
JOIN (VALUES (0.95), (0.97), (0.98), (0.99)) a(q) ON r.swap_obi_l1_q > a.q
JOIN (VALUES (0.90), (0.95), (0.97), (0.98)) b(q) ON r.spot_obi_l1_q > b.q
JOIN (VALUES (0.90), (0.95), (0.97)) c(q) ON r.swap_ob_ofi_1s_q > c.q
JOIN (VALUES (0.90), (0.95), (0.97)) d(q) ON r.swap_ob_ofi_2s_q > d.q
JOIN (VALUES (0.90), (0.95), (0.97), (0.98)) e(q) ON r.swap_trade_flow_1s_q > e.q
JOIN (VALUES (0.90), (0.95), (0.97)) f(q) ON r.swap_trade_flow_2s_q > f.q
JOIN (VALUES (0.90), (0.95), (0.97)) g(q) ON r.spot_trade_flow_1s_q > g.q
JOIN (VALUES (0.90), (0.95), (0.97)) h(q) ON r.spot_trade_flow_2s_q > h.q
