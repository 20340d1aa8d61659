SELECT exchange_id, symbol, feature, pct, value_count, value AS threshold
FROM sorted_study_values, (VALUES (90), (95), (97), (98), (99)) percents(pct)
WHERE NOT regexp_matches(feature, '_l[35]$') AND position = round((value_count - 1) * pct * 0.01)
