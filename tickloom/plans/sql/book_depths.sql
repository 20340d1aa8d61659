-- The summed bid and ask volume of every snapshot at five depths.
SELECT seq, exchange_id, symbol, mkt_type, timestamp, depth,
       coalesce(list_sum(bid_volumes[1:depth]), 0) AS bids,
       coalesce(list_sum(ask_volumes[1:depth]), 0) AS asks,
       (bids - asks) / nullif(bids + asks, 0) AS obi
FROM orderbook, (VALUES (1), (3), (5), (10), (20)) depths(depth)
