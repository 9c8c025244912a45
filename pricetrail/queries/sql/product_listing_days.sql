SELECT *, max(search_date) OVER (PARTITION BY product_category, product_name ORDER BY search_date
                                 RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) AS previous_date
FROM (SELECT product_category, product_name, search_date, listing_id, min(price) AS price FROM products_filtered GROUP BY ALL)
