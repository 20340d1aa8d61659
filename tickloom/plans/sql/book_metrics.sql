SELECT seq, exchange_id, symbol, mkt_type, timestamp,
       bid_prices[1] AS best_bid,
       ask_prices[1] AS best_ask,
       (best_bid + best_ask) / 2 AS mid_price,
       best_ask - best_bid AS spread,
       spread / nullif(mid_price, 0) * 10000 AS spread_bps,
       (best_bid * ask_volumes[1] + best_ask * bid_volumes[1])
           / nullif(bid_volumes[1] + ask_volumes[1] + 1e-8, 0) AS micro_price,
       cost / nullif(coalesce(list_sum(ask_volumes[1:20]), 0) + 1e-8, 0) AS sim_buy_price_avg,
       (sim_buy_price_avg / nullif(mid_price, 0) - 1) * 10000 AS buy_impact_bps
FROM (SELECT *, coalesce(list_sum([ask_prices[i] * ask_volumes[i] FOR i IN range(1, 21)]), 0) AS cost FROM orderbook)
