SELECT exchange_id, symbol, mkt_type, ceil(timestamp / 1000)::BIGINT * 1000 AS bar_end,
       arg_max(mid_price, row_no) AS last_mid, count(*) AS quote_count
FROM quotes
GROUP BY ALL
