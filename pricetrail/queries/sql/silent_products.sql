SELECT product_category, product_name, count(DISTINCT item_id) AS entries, max(search_date) AS last_date,
       ((SELECT max(search_date) FROM price_analysis) - last_date)::INT AS silent_days
FROM search_config LEFT JOIN price_analysis USING (product_category, product_name)
WHERE product_category IS NOT NULL AND product_name IS NOT NULL
GROUP BY product_category, product_name
HAVING last_date IS NULL OR last_date < (SELECT max(search_date) FROM price_analysis)
