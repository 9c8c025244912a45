SELECT ${alert_columns}
FROM (SELECT *, average_before_today AS old_value FROM (${rule_comparisons}))
WHERE variation - alert_threshold > 1e-9
