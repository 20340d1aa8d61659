-- Each study row with the quintiles of five features, null where the feature is.
FROM (SELECT seq, exchange_id, symbol, forward_return_bps AS bps, feature, bucket
      FROM quantile_buckets WHERE buckets = 5)
PIVOT (max(nullif(bucket, -1)) FOR feature IN (
    'swap_trade_flow_1s', 'spot_trade_flow_1s', 'swap_obi_l1', 'spot_obi_l1', 'swap_obi_l5'
))
