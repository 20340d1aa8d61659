WITH candles AS (
    SELECT exchange_id, symbol, mkt_type, archive_date,
           try_cast(regexp_extract(split_part(line, ',', 7), '^-?\d+$') AS BIGINT) AS timestamp,
           try_cast(split_part(line, ',', 5) AS DOUBLE) AS mark_price, 0::DOUBLE AS index_price
    FROM archive_lines
    WHERE kind = 'candles' AND timestamp IS NOT NULL AND mark_price IS NOT NULL
    QUALIFY line_id = min(line_id) OVER (PARTITION BY exchange_id, symbol, timestamp)
)
FROM candles ANTI JOIN mark_price USING (exchange_id, symbol, timestamp)
