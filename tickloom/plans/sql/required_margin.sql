SELECT snapshot_id, account_id, updated_at, count(symbol)::INT AS position_count,
       coalesce(sum(abs(notional) / if(upper(split_part(symbol, '/', 1)) IN ('BTC', 'ETH'), 5, 2)), 0)
           AS required_margin,
       margin_balance AS equity, required_margin > margin_balance AS over_limit
FROM normalize_accounts
GROUP BY snapshot_id, account_id, updated_at, margin_balance
