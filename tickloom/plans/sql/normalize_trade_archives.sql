WITH texts AS (
    SELECT *, split(line, ',') AS f, exchange_id = 'opal' AS names_side,
           if(names_side, f[2], f[1]) AS id, if(names_side, f[6], f[5]) AS sent_time
    FROM archive_lines
    WHERE kind = 'trades'
)
SELECT line_id, exchange_id, symbol, mkt_type, archive_date, id AS trade_id,
       try_cast(if(len(sent_time) = 16, sent_time[1:13], sent_time) AS BIGINT) AS timestamp,
       if(names_side, nullif(f[3], ''), if(lower(f[6]) = 'false', 'buy', 'sell')) AS side,
       try_cast(if(names_side, f[4], f[2]) AS DOUBLE) AS price,
       try_cast(if(names_side, f[5], f[3]) AS DOUBLE) AS amount
FROM texts
WHERE regexp_full_match(id, '-?\d+') AND regexp_full_match(sent_time, '-?\d+') AND price > 0 AND amount > 0
