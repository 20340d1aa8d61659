WITH pages AS (
    SELECT * EXCLUDE (line), try_cast(line AS JSON) AS doc FROM archive_lines WHERE kind = 'pages'
), lists AS (
    SELECT * EXCLUDE (doc),
           if(mkt_type = 'spot',
              doc -> 'result' -> [name FOR name IN json_keys(doc, 'result') IF name <> 'last'][1] -> '$[*]',
              doc -> '$.elements[*].event.Execution.execution') AS items
    FROM pages
), elements AS (
    SELECT * EXCLUDE (items), generate_subscripts(items, 1) AS item_no, unnest(items) AS item FROM lists
), parsed AS (
    SELECT *, item ->> 6 AS trade_id, round(try_cast(item ->> 2 AS DOUBLE) * 1000)::BIGINT AS timestamp,
           CASE item ->> 3 WHEN 'b' THEN 'buy' WHEN 's' THEN 'sell' END AS side,
           try_cast(item ->> 0 AS DOUBLE) AS price, try_cast(item ->> 1 AS DOUBLE) AS amount
    FROM elements
    WHERE mkt_type = 'spot' AND side IS NOT NULL AND price > 0 AND amount > 0
    UNION ALL
    SELECT *, item ->> 'uid', try_cast(item ->> 'timestamp' AS BIGINT), lower(item ->> '$.takerOrder.direction'),
           try_cast(item ->> 'price' AS DOUBLE), try_cast(item ->> 'quantity' AS DOUBLE)
    FROM elements
    WHERE mkt_type = 'swap'
)
SELECT line_id, exchange_id, symbol, mkt_type, archive_date, trade_id, timestamp, side, price, amount
FROM parsed
WHERE trade_id IS NOT NULL AND epoch_ms(timestamp)::DATE = archive_date
QUALIFY row_number() OVER (PARTITION BY exchange_id, symbol, mkt_type, trade_id ORDER BY line_id, item_no) = 1
