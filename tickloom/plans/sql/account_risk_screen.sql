WITH judged AS (
    SELECT s.*,
           CASE WHEN action = 'close' THEN if(position_side IS NULL, 'no_position', 'passed')
                WHEN action IS NULL OR action <> 'open' THEN 'bad_action'
                WHEN s.snapshot_id IS NULL THEN 'no_account'
                WHEN snapshot_age_ms > 3000 THEN 'account_stale'
                WHEN f.status <> 'ok' THEN f.status
                WHEN NOT can_trade THEN 'trading_off'
                WHEN is_stale THEN 'stale'
                WHEN is_cooling THEN 'cooldown'
                WHEN stop_loss_count >= 5 THEN 'stop_limit'
                WHEN position_side IS NOT NULL THEN 'has_position'
                WHEN notional_usd IS NULL OR notional_usd <= 0 OR notional_usd > 2500 THEN 'bad_notional'
                WHEN m.required_margin + notional_usd / if(upper(split_part(symbol, '/', 1)) IN ('BTC', 'ETH'), 5, 2)
                     > s.equity THEN 'over_margin'
                WHEN spread_bps IS NULL OR spread_bps < 0 THEN 'no_quote'
                WHEN spread_bps > 3 THEN 'wide_spread'
                WHEN NOT has_edge THEN 'no_edge'
                WHEN s.equity - notional_usd * cost_bps / 10000 <= f.equity_floor + 250 THEN 'no_headroom'
                ELSE 'passed' END AS reason
    FROM signal_states s
    LEFT JOIN equity_floor_monitor f ON f.snapshot_id = s.snapshot_id
    LEFT JOIN required_margin m ON m.snapshot_id = s.snapshot_id
)
SELECT event_id, account_id, symbol, timestamp, reason = 'passed' AS allowed, reason FROM judged
