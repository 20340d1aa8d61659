WITH tagged AS (
    SELECT DISTINCT line_id, account_id, exchange_id,
           CASE WHEN contains(line, '[TRADE_OPEN]') THEN 'TRADE_OPEN'
                WHEN contains(line, '[TRADE_CLOSE]') THEN 'TRADE_CLOSE'
                WHEN contains(line, '[FEATURE]') THEN 'FEATURE' END AS tag,
           try_cast(regexp_extract(line, '\{.*\}') AS JSON) AS record
    FROM journal_lines
)
SELECT line_id, account_id, exchange_id, tag,
       try_cast(regexp_extract(record ->> 'ts', '^-?\d+$') AS BIGINT) AS ts,
       record ->> 'symbol' AS symbol,
       record ->> 'side' AS side,
       try_cast(CASE tag WHEN 'TRADE_OPEN' THEN record ->> 'price' WHEN 'TRADE_CLOSE' THEN record ->> 'exit_price' END
                AS DOUBLE) AS price,
       try_cast(record ->> 'qty' AS DOUBLE) AS qty,
       record ->> 'reason' AS reason,
       try_cast(record ->> 'pnl_usd' AS DOUBLE) AS pnl_usd,
       try_cast(record ->> 'pnl_bps' AS DOUBLE) AS pnl_bps,
       try_cast(record ->> '$.features.mid_price_swap' AS DOUBLE) AS mid_price_swap,
       try_cast(record ->> '$.features.swap_obi_l1' AS DOUBLE) AS swap_obi_l1
FROM tagged
WHERE ts IS NOT NULL AND symbol IS NOT NULL
  AND CASE tag WHEN 'TRADE_OPEN' THEN price > 0 AND qty > 0
               WHEN 'TRADE_CLOSE' THEN price + pnl_usd + pnl_bps IS NOT NULL
               WHEN 'FEATURE' THEN true END
