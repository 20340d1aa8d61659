-- Tradable snapshots, numbered per series. Only the last row at a time can be an as-of match.
SELECT m.*, i.obi_l1, i.obi_l3, i.obi_l5, i.obi_l10, i.obi_l20,
       o.bid_volumes[1] AS bid_volume,
       o.ask_volumes[1] AS ask_volume,
       row_number() OVER series AS row_no,
       lead(m.timestamp) OVER series IS DISTINCT FROM m.timestamp AS is_last
FROM book_metrics m JOIN book_imbalance i ON i.seq = m.seq JOIN orderbook o ON o.seq = m.seq
WHERE m.best_bid > 0 AND m.best_ask > 0 AND o.bid_volumes[1] > 0 AND o.ask_volumes[1] > 0
WINDOW series AS (PARTITION BY m.exchange_id, m.symbol, m.mkt_type ORDER BY m.timestamp, m.seq)
