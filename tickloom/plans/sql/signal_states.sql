-- Each recorded signal with the account, market and ledger state of its time.
WITH ledger AS (
    SELECT *, ts AS timestamp FROM daily_risk_ledger
    QUALIFY line_id = max(line_id) OVER (PARTITION BY account_id, symbol, ts)
)
SELECT a.*, e.sig.action, e.sig.notional_usd, e.sig.cost_bps,
       coalesce(e.sig.expected_edge_bps > e.sig.cost_bps, false) AS has_edge,
       coalesce(e.timestamp - greatest(s.timestamp, w.timestamp) > 3000, true) AS is_stale,
       w.spread_bps,
       e.timestamp < l.cooldown_until AS is_cooling,
       if(l.risk_date = epoch_ms(e.timestamp)::DATE, l.daily_pnl, 0) AS daily_pnl,
       if(l.risk_date = epoch_ms(e.timestamp)::DATE, l.stop_loss_count, 0) AS stop_loss_count
FROM executor_events e
ASOF LEFT JOIN last_spot_quotes s USING (exchange_id, symbol, timestamp)
ASOF LEFT JOIN (FROM swap_quotes WHERE is_last) w USING (exchange_id, symbol, timestamp)
ASOF LEFT JOIN ledger l USING (account_id, symbol, timestamp)
JOIN signal_account_lookup a ON a.event_id = e.event_id
