SELECT seq, exchange_id, symbol, timestamp, mid_price_swap, mid_price_spot,
       if(mark_price_age_ms <= 100, mark_price, NULL) AS mark_price,
       coalesce(mid_price_swap - mid_price_spot, 0) AS basis,
       if(mark_price_age_ms <= 100, mid_price_swap - mark_price, NULL) AS premium_discount
FROM align_feeds
