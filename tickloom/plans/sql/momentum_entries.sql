SELECT seq, exchange_id, symbol, timestamp, if(signal_long = 1, 'long', 'short') AS side,
       if(signal_long = 1, best_ask * (1 + buy_impact_bps / 10000), best_bid * (1 - buy_impact_bps / 10000))
           AS entry_price
FROM maker_features
WHERE (signal_long = 1 OR signal_short = -1) AND spread / best_ask <= 0.0003
