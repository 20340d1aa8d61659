WITH snapshots AS (
    FROM account_snapshots QUALIFY snapshot_id = max(snapshot_id) OVER (PARTITION BY account_id, updated_at)
)
SELECT e.event_id, e.account_id, e.symbol, e.timestamp, s.snapshot_id, e.timestamp - s.updated_at AS snapshot_age_ms,
       s.can_trade, s.balance.available_balance, s.balance.margin_balance AS equity,
       p.side AS position_side, p.contracts, p.notional AS position_notional
FROM (FROM executor_events WHERE kind = 'signal') e
ASOF LEFT JOIN snapshots s ON s.account_id = e.account_id AND s.updated_at <= e.timestamp
LEFT JOIN normalize_accounts p
    ON p.snapshot_id = s.snapshot_id
    AND p.symbol = if(contains(e.symbol, ':'), e.symbol, e.symbol || ':' || split_part(e.symbol, '/', -1))
