SELECT account_id, snapshot_id, updated_at, equity_floor, status,
       min(updated_at) FILTER (status = 'breached') OVER (PARTITION BY account_id) AS breached_at
FROM equity_floor_monitor
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC, snapshot_id DESC) = 1
