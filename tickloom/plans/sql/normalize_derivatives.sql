WITH texts AS (
    SELECT *, 'mark_price' AS feed, doc ->> 'markPrice' AS a,
           coalesce(doc ->> 'indexPrice', if(exchange_id = 'opal' AND channel = 'mark_price', '0', NULL)) AS b
    FROM payload_documents WHERE channel IN ('mark_price', 'ticker')
    UNION ALL
    SELECT *, 'funding_rate', doc ->> '$.info.r', doc ->> '$.info.T'
    FROM payload_documents WHERE channel = 'mark_price' AND exchange_id = 'basalt'
    UNION ALL
    SELECT *, 'funding_rate', doc ->> '$.info.funding_rate', doc ->> '$.info.next_funding_rate_time'
    FROM payload_documents WHERE channel = 'ticker'
    UNION ALL
    SELECT *, 'funding_rate', doc ->> 'fundingRate', doc ->> 'nextFundingTimestamp'
    FROM payload_documents WHERE channel = 'funding_rate'
    UNION ALL
    SELECT *, 'open_interest', doc ->> 'baseVolume',
           if(channel = 'ticker', doc ->> '$.info.openInterest', doc ->> 'openInterestAmount')
    FROM payload_documents WHERE channel IN ('open_interest', 'ticker')
)
SELECT payload_id, feed, exchange_id, symbol, mkt_type,
       try_cast(regexp_extract(
           coalesce(doc ->> if(channel = 'funding_rate', 'fundingTimestamp', 'timestamp'), local_timestamp::TEXT),
           '^-?\d+$'
       ) AS BIGINT) AS timestamp,
       local_timestamp,
       if(feed = 'mark_price', try_cast(a AS DOUBLE), NULL) AS mark_price,
       if(feed = 'mark_price', try_cast(b AS DOUBLE), NULL) AS index_price,
       if(feed = 'funding_rate', try_cast(a AS DOUBLE), NULL) AS funding_rate,
       if(feed = 'funding_rate', try_cast(regexp_extract(b, '^-?\d+$') AS BIGINT), NULL) AS next_funding_rate_timestamp,
       if(feed = 'open_interest', try_cast(a AS DOUBLE), NULL) AS base_volume,
       if(feed = 'open_interest', try_cast(b AS DOUBLE), NULL) AS open_interest_amount
FROM texts
QUALIFY bool_and(timestamp + coalesce(mark_price + index_price, funding_rate + next_funding_rate_timestamp,
                                      base_volume + open_interest_amount) IS NOT NULL) OVER (PARTITION BY payload_id)
