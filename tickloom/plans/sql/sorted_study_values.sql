-- Each feature's non-null values with their 0-based ascending position within the instrument.
SELECT exchange_id, symbol, feature, value,
       row_number() OVER (PARTITION BY exchange_id, symbol, feature ORDER BY value) - 1 AS position,
       count(*) OVER (PARTITION BY exchange_id, symbol, feature) AS value_count
FROM study_values
WHERE value IS NOT NULL
