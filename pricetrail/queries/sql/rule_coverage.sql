SELECT rule_id, count(seen) AS products, count(DISTINCT f.product_category) AS categories,
       count(*) FILTER (seen = (SELECT max(search_date) FROM price_analysis)) AS current_products, max(seen) AS last_date
FROM alert_config r
LEFT JOIN (SELECT product_category, product_name, max(search_date) AS seen FROM price_analysis GROUP BY ALL) f
       ON ${rule_covers_product}
GROUP BY rule_id
