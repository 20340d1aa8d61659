SELECT scope, count(seq) AS row_count, count(seq) FILTER (volatility_trigger = 1) AS positives,
       avg(volatility_trigger) AS positive_ratio
FROM (VALUES ('all'), ('train'), ('test')) scopes(scope) LEFT JOIN purged_split ON scope IN ('all', split)
GROUP BY scope
