SELECT exchange_id, symbol, mkt_type, width_s,
       ceil(timestamp / (width_s * 1000))::BIGINT * width_s * 1000 AS bar_end,
       sum(if(ceil(previous_timestamp / (width_s * 1000)) = ceil(timestamp / (width_s * 1000)), step, 0)) AS ofi,
       count(*) AS quote_count
FROM quote_steps, (VALUES (1), (2), (10), (30), (60), (120)) widths(width_s)
GROUP BY ALL
