SELECT account_id, (row_number() OVER (PARTITION BY account_id ORDER BY line_id DESC))::INT AS recency,
       line_id, ts, symbol, reason, pnl_usd, pnl_bps
FROM closes
QUALIFY recency <= 10
