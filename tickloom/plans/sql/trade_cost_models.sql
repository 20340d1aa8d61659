WITH pairs AS (
    SELECT *, lag({tag: tag, line_id: line_id, ts: ts, price: price, qty: qty})
                  OVER (PARTITION BY account_id, symbol ORDER BY ts, line_id) AS entry
    FROM journal_scan
    WHERE tag <> 'FEATURE'
)
SELECT line_id AS close_line_id, entry.line_id AS open_line_id, account_id, symbol, ts - entry.ts AS hold_ms,
       (price / entry.price - 1) * 10000 AS gross_bps,
       ((price - entry.price) - 0.0005 * (entry.price + price) - 0.0006 * entry.price) * entry.qty AS cash_pnl_usd,
       cash_pnl_usd / (entry.price * entry.qty) * 10000 AS cash_bps,
       (0.9998 * price / (1.0002 * entry.price) - 1) * 10000 AS price_bps,
       gross_bps - 6 AS flat_bps
FROM pairs
WHERE tag = 'TRADE_CLOSE' AND entry.tag = 'TRADE_OPEN'
