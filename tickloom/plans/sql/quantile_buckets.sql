-- The quintile and the decile of every study value.
WITH positions AS (
    SELECT *, lead(value, 1, value) OVER (PARTITION BY exchange_id, symbol, feature ORDER BY position) AS next_value
    FROM sorted_study_values
), edges AS (
    SELECT DISTINCT exchange_id, symbol, feature, buckets,
           value + (next_value - value) * ((value_count - 1) * step % buckets / buckets) AS edge
    FROM positions, (VALUES (5), (10)) sizes(buckets), range(1, 10) steps(step)
    WHERE step < buckets AND position = (value_count - 1) * step // buckets
)
SELECT v.*, if(v.value IS NULL, -1, count(*) FILTER (edge < v.value))::INT AS bucket
FROM (FROM study_values, (VALUES (5), (10)) sizes(buckets)) v
LEFT JOIN edges USING (exchange_id, symbol, feature, buckets)
GROUP BY v.seq, v.exchange_id, v.symbol, v.timestamp, v.forward_return_bps, v.feature, v.value, v.buckets
