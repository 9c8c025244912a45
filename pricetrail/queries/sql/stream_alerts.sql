SELECT search_date, rule_id, product_category, product_name, new_value, old_value, variation FROM (${backfill_alerts})
