-- Each snapshot with the wallet balance of its risk day's first valid snapshot, null if it is invalid itself.
WITH readings AS (
    SELECT snapshot_id, account_id, updated_at, epoch_ms(updated_at - 1800000)::DATE AS risk_date,
           balance.margin_balance AS equity,
           if(equity > 0 AND balance.wallet_balance > 0, balance.wallet_balance, NULL) AS wallet
    FROM account_snapshots
)
SELECT * EXCLUDE (wallet),
       CASE WHEN wallet IS NOT NULL THEN first_value(wallet IGNORE NULLS)
           OVER (PARTITION BY account_id, risk_date ORDER BY updated_at, snapshot_id) END AS opening
FROM readings
