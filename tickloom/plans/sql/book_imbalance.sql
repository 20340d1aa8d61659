SELECT seq, exchange_id, symbol, mkt_type, timestamp,
       max(obi) FILTER (depth = 1) AS obi_l1,
       max(obi) FILTER (depth = 3) AS obi_l3,
       max(obi) FILTER (depth = 5) AS obi_l5,
       max(obi) FILTER (depth = 10) AS obi_l10,
       max(obi) FILTER (depth = 20) AS obi_l20
FROM book_depths
GROUP BY ALL
