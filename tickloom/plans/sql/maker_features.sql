WITH imbalances AS (
    SELECT seq, (bids - asks) / nullif(bids + asks + 1e-8, 0) AS obi FROM book_depths WHERE depth = 5
), aligned AS (
    SELECT q.*, qi.obi AS swap_obi_l5, si.obi AS spot_obi_l5,
           coalesce(ts.signed_amount, 0) AS spot_size,
           if(q.timestamp - tw.timestamp <= 100, tw.signed_amount, 0) AS swap_size,
           last_value(o.open_interest_amount IGNORE NULLS)
               OVER (PARTITION BY q.exchange_id, q.symbol ORDER BY q.row_no) AS interest,
           coalesce(q.mid_price - s.mid_price, 0) AS basis,
           if(q.timestamp - m.timestamp <= 100, q.mid_price - m.mark_price, NULL) AS premium_discount
    FROM swap_quotes q
    ASOF LEFT JOIN last_spot_quotes s USING (exchange_id, symbol, timestamp)
    ASOF LEFT JOIN (FROM valid_trades WHERE is_last AND mkt_type = 'spot') ts USING (exchange_id, symbol, timestamp)
    ASOF LEFT JOIN (FROM valid_trades WHERE is_last AND mkt_type = 'swap') tw USING (exchange_id, symbol, timestamp)
    ASOF LEFT JOIN last_mark_prices m USING (exchange_id, symbol, timestamp)
    ASOF LEFT JOIN last_open_interest o USING (exchange_id, symbol, timestamp)
    LEFT JOIN imbalances qi ON qi.seq = q.seq
    LEFT JOIN imbalances si ON si.seq = s.seq
), flows AS (
    SELECT *,
           if(row_no >= 10, sum(swap_size) OVER (instrument ROWS 9 PRECEDING), 0) AS swap_ofi_1s,
           if(row_no >= 20, sum(spot_size) OVER (instrument ROWS 19 PRECEDING), NULL) AS spot_ofi_2s,
           coalesce(interest - lag(interest, 10) OVER instrument, 0) AS oi_momentum
    FROM aligned
    WINDOW instrument AS (PARTITION BY exchange_id, symbol ORDER BY row_no)
)
SELECT seq, exchange_id, symbol, timestamp, best_bid, best_ask, mid_price, spread, buy_impact_bps,
       if(swap_ofi_1s > 30 AND swap_obi_l5 > 0.75 AND spot_ofi_2s > 15 AND spot_obi_l5 > 0.5, 1, 0) AS signal_long,
       if(swap_ofi_1s < -30 AND swap_obi_l5 < -0.75 AND spot_ofi_2s < -15 AND spot_obi_l5 < -0.5 AND oi_momentum > 0,
          -1, 0) AS signal_short,
       swap_ofi_1s, swap_obi_l5, spot_ofi_2s, spot_obi_l5, oi_momentum, basis, premium_discount
FROM flows
