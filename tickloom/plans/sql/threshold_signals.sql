SELECT seq, exchange_id, symbol, timestamp, 'long' AS side, mid_price, swap_obi_l1, spot_obi_l1, swap_ob_ofi_1s,
       swap_ob_ofi_2s, swap_trade_flow_1s, swap_trade_flow_2s, spot_trade_flow_1s, spot_trade_flow_2s
FROM study_features
WHERE swap_obi_l1 >= 0.8768793173506705 AND spot_obi_l1 > 0.9307950374053251
  AND swap_ob_ofi_1s >= 11.486 AND swap_ob_ofi_2s >= 20.408
  AND swap_trade_flow_1s >= 70531.1612 AND swap_trade_flow_2s >= 148789.8495
  AND spot_trade_flow_1s >= 5136.0911355 AND spot_trade_flow_2s >= 12682.5922802
