SELECT line_id, account_id, symbol, ts, epoch_ms(ts)::DATE AS risk_date,
       sum(pnl_usd) OVER same_day AS daily_pnl,
       count(*) FILTER (reason = 'stop_loss') OVER same_day AS stop_loss_count,
       max(ts) FILTER (reason = 'stop_loss') OVER (PARTITION BY account_id, symbol ORDER BY ts, line_id)
           AS last_stop_ts,
       ts + 3000 AS cooldown_until
FROM closes
WINDOW same_day AS (PARTITION BY account_id, symbol, epoch_ms(ts)::DATE ORDER BY ts, line_id)
