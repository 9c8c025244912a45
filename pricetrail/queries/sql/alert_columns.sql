search_date, rule_id, alert_type, alert_period, alert_threshold, product_category, product_name,
category_and_name, new_value, old_value,
CASE WHEN new_value <> 0 THEN abs(old_value - new_value) / new_value
     WHEN old_value <> 0 THEN 'infinity'::DOUBLE END AS variation
