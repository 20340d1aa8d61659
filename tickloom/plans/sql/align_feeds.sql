WITH funding AS (
    FROM funding_rate QUALIFY seq = max(seq) OVER (PARTITION BY exchange_id, symbol, timestamp)
), forced AS (
    FROM liquidations QUALIFY seq = max(seq) OVER (PARTITION BY exchange_id, symbol, timestamp)
)
SELECT q.seq, q.exchange_id, q.symbol, q.timestamp, q.mid_price AS mid_price_swap,
       s.mid_price AS mid_price_spot, q.timestamp - s.timestamp AS mid_price_spot_age_ms,
       ts.price AS trade_price_spot, q.timestamp - ts.timestamp AS trade_price_spot_age_ms,
       tw.price AS trade_price_swap, q.timestamp - tw.timestamp AS trade_price_swap_age_ms,
       m.mark_price, q.timestamp - m.timestamp AS mark_price_age_ms,
       o.open_interest_amount, q.timestamp - o.timestamp AS open_interest_amount_age_ms,
       f.funding_rate, q.timestamp - f.timestamp AS funding_rate_age_ms,
       l.price AS liquidation_price, q.timestamp - l.timestamp AS liquidation_price_age_ms
FROM swap_quotes q
ASOF LEFT JOIN last_spot_quotes s USING (exchange_id, symbol, timestamp)
ASOF LEFT JOIN (FROM valid_trades WHERE is_last AND mkt_type = 'spot') ts USING (exchange_id, symbol, timestamp)
ASOF LEFT JOIN (FROM valid_trades WHERE is_last AND mkt_type = 'swap') tw USING (exchange_id, symbol, timestamp)
ASOF LEFT JOIN last_mark_prices m USING (exchange_id, symbol, timestamp)
ASOF LEFT JOIN last_open_interest o USING (exchange_id, symbol, timestamp)
ASOF LEFT JOIN funding f USING (exchange_id, symbol, timestamp)
ASOF LEFT JOIN forced l USING (exchange_id, symbol, timestamp)
