SELECT *,
       CASE WHEN equity_floor IS NULL THEN 'invalid'
            WHEN bool_or(equity <= equity_floor) OVER (PARTITION BY account_id ORDER BY updated_at, snapshot_id)
                THEN 'breached'
            WHEN equity <= equity_floor + 250 THEN 'buffer'
            ELSE 'ok' END AS status
FROM (SELECT * EXCLUDE (opening), if(opening > 0, greatest(94000, 0.97 * opening), NULL) AS equity_floor
      FROM equity_readings)
