WITH flows AS (
    FROM trailing_trade_flow
    WHERE mkt_type = 'swap'
    QUALIFY seq = max(seq) OVER (PARTITION BY exchange_id, symbol, timestamp)
)
SELECT q.seq, q.exchange_id, q.symbol, q.timestamp, q.obi_l1 AS swap_obi_l1, s.obi_l1 AS spot_obi_l1,
       o.ofi_1s AS swap_ob_ofi_1s, f.flow_1s AS swap_trade_flow_1s,
       (8 + if(q.obi_l1 > 0.85, 5, 0) + 4 + 3 + 3)::DOUBLE AS expected_edge_bps, 16::DOUBLE AS cost_bps,
       least(1, (expected_edge_bps - cost_bps) / 20) AS confidence, 2500::DOUBLE AS notional_usd
FROM swap_quotes q
ASOF LEFT JOIN last_spot_quotes s USING (exchange_id, symbol, timestamp)
ASOF LEFT JOIN flows f USING (exchange_id, symbol, timestamp)
JOIN trailing_ofi o ON o.seq = q.seq
WHERE q.obi_l1 > 0.70 AND s.obi_l1 > 0.70 AND o.ofi_1s > 0 AND f.flow_1s > 0 AND expected_edge_bps - cost_bps >= 3
