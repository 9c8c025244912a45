WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id FROM price_analysis),
pairs AS (
    SELECT f.row_id, f.search_date, rule_id, alert_type, alert_period, alert_threshold,
           f.product_category, f.product_name, f.product_category || ' ' || f.product_name AS category_and_name,
           CASE alert_type WHEN 'count' THEN f.price_count WHEN 'mean' THEN f.price_mean
                           WHEN 'median' THEN f.price_median ELSE f.price_min END AS new_value,
           CASE alert_type WHEN 'count' THEN h.price_count WHEN 'mean' THEN h.price_mean
                           WHEN 'median' THEN h.price_median ELSE h.price_min END AS past_value,
           h.search_date < f.search_date AS is_earlier
    FROM alert_config r
    JOIN numbered f ON ${rule_covers_product}
    JOIN price_analysis h ON h.product_category = f.product_category AND h.product_name = f.product_name
                         AND f.search_date - h.search_date BETWEEN 0 AND alert_period
    WHERE alert_period >= 1 AND alert_threshold >= 0 AND alert_type IN ('count', 'mean', 'median', 'min')
)
SELECT * EXCLUDE (past_value, is_earlier), avg(past_value) AS average_with_today,
       avg(past_value) FILTER (is_earlier) AS average_before_today
FROM pairs
GROUP BY ALL
