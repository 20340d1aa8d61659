SELECT account_id, coalesce(reason, 'unknown') AS reason, count(*) AS closed_trades FROM closes GROUP BY ALL
