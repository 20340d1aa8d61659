SELECT * FROM last_price_bars
