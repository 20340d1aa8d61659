WITH official AS (
    FROM official_trades QUALIFY line_id = min(line_id) OVER (PARTITION BY exchange_id, symbol, mkt_type, trade_id)
)
SELECT exchange_id, symbol, mkt_type, trade_id, archive_date, timestamp, side, price, amount
FROM official ANTI JOIN trades USING (exchange_id, symbol, mkt_type, trade_id)
