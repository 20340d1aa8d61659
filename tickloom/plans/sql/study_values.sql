-- The study features with one row per quote and feature.
SELECT seq, exchange_id, symbol, timestamp, forward_return_bps, feature, value
FROM study_features
UNPIVOT INCLUDE NULLS (value FOR feature IN (
    swap_obi_l1, swap_obi_l3, swap_obi_l5, spot_obi_l1, spot_obi_l3, spot_obi_l5, swap_ob_ofi_1s, swap_ob_ofi_2s,
    swap_trade_flow_1s, swap_trade_flow_2s, spot_trade_flow_1s, spot_trade_flow_2s
))
