SELECT exchange_id, symbol, mkt_type, width_s,
       ceil(timestamp / (width_s * 1000))::BIGINT * width_s * 1000 AS bar_end,
       sum(price * signed_amount) AS signed_turnover,
       sum(signed_amount) AS signed_amount,
       sum(price * amount) AS turnover,
       count(*) AS trade_count
FROM valid_trades, (VALUES (1), (2), (10), (30), (60), (120)) widths(width_s)
GROUP BY ALL
