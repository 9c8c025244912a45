SELECT rule_id, row_number() OVER (ORDER BY rule_id) - 1 AS file_pos,
       CASE WHEN product_category IS NULL OR product_name IS NULL OR alert_period IS NULL OR alert_type IS NULL
                 OR alert_threshold IS NULL THEN 'missing_field'
            WHEN alert_type NOT IN ('count', 'mean', 'median', 'min') THEN 'bad_type'
            WHEN alert_period < 1 THEN 'bad_period'
            WHEN alert_threshold < 0 THEN 'bad_threshold'
            WHEN row_number() OVER copies > 1 THEN 'repeated'
            ELSE 'ok' END AS verdict,
       CASE WHEN product_category IS NULL OR product_name IS NULL THEN NULL
            WHEN product_category = 'all' AND product_name = 'all' THEN 'everything'
            WHEN product_name = 'all' THEN 'category'
            WHEN product_category = 'all' THEN 'name'
            ELSE 'product' END AS rule_scope
FROM alert_config
WINDOW copies AS (PARTITION BY product_category, product_name, alert_period, alert_type, alert_threshold ORDER BY rule_id)
