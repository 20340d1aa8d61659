SELECT a.seq, a.exchange_id, a.symbol, a.timestamp, inventory,
       mid_price - 45 * inventory + 6 * maker_alpha AS reservation_price,
       CASE WHEN inventory < 1
            THEN reservation_price - greatest(50 + if(maker_alpha > 0, -0.3, 1.5) * abs(maker_alpha), 40) END
                AS bid_quote,
       CASE WHEN inventory > -1
            THEN reservation_price + greatest(50 + if(maker_alpha > 0, 1.5, -0.3) * abs(maker_alpha), 40) END
                AS ask_quote
FROM alpha_scores a JOIN quotes USING (seq) JOIN holdings USING (seq)
WHERE maker_alpha IS NOT NULL
