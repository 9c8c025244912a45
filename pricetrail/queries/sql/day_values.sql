SELECT product_category, product_name, search_date, avg(price_median) AS day_value FROM price_analysis GROUP BY ALL
