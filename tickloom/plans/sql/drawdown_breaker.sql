WITH totals AS (
    SELECT line_id, account_id, ts, sum(pnl_bps) OVER (PARTITION BY account_id ORDER BY ts, line_id) AS total_bps
    FROM closes
), peaks AS (
    SELECT *, greatest(max(total_bps) OVER (PARTITION BY account_id ORDER BY ts, line_id), 0) AS peak_bps,
           peak_bps - total_bps AS drawdown_bps
    FROM totals
)
SELECT *, max(drawdown_bps) OVER (PARTITION BY account_id ORDER BY ts, line_id) > 350 AS halted FROM peaks
