SELECT account_id,
       (SELECT count(*) FROM journal_scan o WHERE o.account_id = c.account_id AND o.tag = 'TRADE_OPEN') AS open_trades,
       count(*) AS closed_trades, 100 * avg((pnl_usd > 0)::INT) AS win_rate_pct,
       sum(pnl_usd) AS total_pnl_usd, avg(pnl_usd) AS avg_pnl_usd,
       avg(pnl_bps) AS avg_pnl_bps, min(pnl_bps) AS min_pnl_bps, max(pnl_bps) AS max_pnl_bps
FROM closes c
GROUP BY account_id
