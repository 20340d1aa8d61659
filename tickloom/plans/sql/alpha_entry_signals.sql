WITH scored AS (
    SELECT a.*, best_bid, best_ask, spread, bid_volume, ask_volume, buy_impact_bps,
           40 * (1 + 0.1 * inventory) AS maker_limit,
           if(count(basis) OVER recent = 50, basis - avg(basis) OVER recent, NULL) AS excess
    FROM alpha_scores a JOIN quotes USING (seq) JOIN holdings USING (seq)
    WINDOW recent AS (PARTITION BY a.exchange_id, a.symbol ORDER BY row_no ROWS 49 PRECEDING)
), fired AS (
    SELECT *, 'taker_long' AS rule_name FROM scored
    WHERE taker_alpha > 55 AND excess > 15 AND excess > 0.0005 * best_ask + 0.0003 * best_bid + buy_impact_bps
    UNION ALL
    SELECT *, 'taker_short' FROM scored
    WHERE taker_alpha < -55 AND weighted_obi < 0.5 AND spot_flow < 0 AND spread * (bid_volume - ask_volume) < 0
    UNION ALL
    SELECT *, if(6 * maker_alpha > maker_limit, 'maker_long', 'maker_short') FROM scored
    WHERE 6 * maker_alpha > maker_limit OR 6 * maker_alpha < -maker_limit
)
SELECT seq, exchange_id, symbol, timestamp, rule_name,
       if(rule_name LIKE 'taker%', taker_alpha, 6 * maker_alpha) AS alpha,
       if(rule_name LIKE '%long', best_ask, best_bid) AS entry_price,
       if(rule_name = 'taker_short', least(30 + 2 * abs(momentum), 250), NULL) AS profit_target
FROM fired
