SELECT ${alert_columns}, coalesce(variation - alert_threshold > 1e-9, false) AS fires
FROM (SELECT *, average_with_today AS old_value FROM (${rule_comparisons}))
WHERE search_date = (SELECT max(search_date) FROM price_analysis)
