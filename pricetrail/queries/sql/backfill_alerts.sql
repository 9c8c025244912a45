SELECT ${alert_columns}
FROM (SELECT *, average_with_today AS old_value FROM (${rule_comparisons}))
WHERE variation - alert_threshold > 1e-9
