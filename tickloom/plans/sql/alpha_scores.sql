WITH blends AS (
    SELECT q.seq, q.exchange_id, q.symbol, q.timestamp,
           w.mid_price - q.mid_price AS basis, b.swap_amount AS momentum, b.spot_amount AS spot_flow,
           0.5 * q.obi_l5 + 0.3 * q.obi_l10 + 0.2 * q.obi_l20 AS weighted_obi,
           3 * q.obi_l5 + 0.2 * basis + 0.01 * momentum AS maker,
           2 * weighted_obi + 1.5 * b.spot_amount + 0.08 * momentum AS taker
    FROM (FROM quotes WHERE mkt_type = 'spot') q
    ASOF LEFT JOIN (FROM swap_quotes WHERE is_last) w USING (exchange_id, symbol, timestamp)
    JOIN ended_bars b ON b.seq = q.seq AND b.width_s = 1
)
SELECT * EXCLUDE (maker, taker),
       sign(maker) * least(abs(maker), 10) AS maker_alpha,
       10 * sign(taker) * least(abs(taker), 10) AS taker_alpha
FROM blends
