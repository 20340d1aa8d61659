WITH ranks AS (
    SELECT seq, exchange_id, symbol, timestamp, feature || '_q' AS name,
           if(value IS NULL, NULL, (rank() OVER ascending + count(*) OVER ascending) / 2)
               / count(*) OVER (PARTITION BY exchange_id, symbol, feature) AS q
    FROM study_values
    WINDOW ascending AS (PARTITION BY exchange_id, symbol, feature ORDER BY value NULLS LAST)
)
FROM ranks
PIVOT (max(q) FOR name IN (
    'swap_obi_l1_q', 'spot_obi_l1_q', 'swap_ob_ofi_1s_q', 'swap_ob_ofi_2s_q',
    'swap_trade_flow_1s_q', 'swap_trade_flow_2s_q', 'spot_trade_flow_1s_q', 'spot_trade_flow_2s_q'
))
