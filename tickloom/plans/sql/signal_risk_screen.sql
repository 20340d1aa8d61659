WITH judged AS (
    SELECT *,
           CASE WHEN is_stale THEN 'stale'
                WHEN NOT can_trade THEN 'trading_off'
                WHEN is_cooling THEN 'cooldown'
                WHEN daily_pnl <= -500 THEN 'daily_loss'
                WHEN stop_loss_count >= 5 THEN 'stop_limit'
                WHEN position_side IS NOT NULL AND action = 'open' THEN 'has_position'
                WHEN notional_usd IS NULL OR notional_usd > 2500 THEN 'bad_notional'
                WHEN spread_bps IS NULL THEN 'no_quote'
                WHEN spread_bps > 3 THEN 'wide_spread'
                WHEN NOT has_edge THEN 'no_edge'
                ELSE 'passed' END AS reason
    FROM signal_states
)
SELECT event_id, account_id, symbol, timestamp, reason = 'passed' AS allowed, reason FROM judged
