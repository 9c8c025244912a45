SELECT week_start,
       CASE grouping(category, name) WHEN 0 THEN 'product' WHEN 1 THEN 'category' ELSE 'total' END AS rollup_level,
       coalesce(category, 'all') AS product_category, coalesce(name, 'all') AS product_name,
       count(*) AS listing_rows, count(DISTINCT listing_id) AS listings, count(DISTINCT seller_id) AS sellers,
       avg(price) AS price_mean, median(price) AS price_median, min(price) AS price_min
FROM (
    SELECT date_trunc('week', search_date)::DATE AS week_start, product_category AS category, product_name AS name,
           listing_id, seller_id, price
    FROM products_filtered
)
GROUP BY week_start, ROLLUP (category, name)
