SELECT search_date, product_category, product_name, count(*)::INT AS price_count, avg(price) AS price_mean,
       median(price) AS price_median, min(price) AS price_min
FROM products_filtered
GROUP BY ALL
