SELECT search_date,
       row_number() OVER (PARTITION BY search_date ORDER BY rule_id, product_category, product_name, new_value) AS block_no,
       count(*) OVER (PARTITION BY search_date) AS block_count, rule_id, 'Price alerts for ' || search_date AS subject,
       concat_ws(' | ', category_and_name, alert_type, alert_period,
                 round(new_value::DECIMAL(38, 6), 2), round(old_value::DECIMAL(38, 6), 2),
                 CASE WHEN isinf(variation) THEN 'inf' ELSE round(variation::DECIMAL(38, 6), 3)::VARCHAR END,
                 round(alert_threshold::DECIMAL(38, 6), 3)) AS block_text
FROM (${backfill_alerts})
