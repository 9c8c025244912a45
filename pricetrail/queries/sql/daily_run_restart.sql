WITH run_dates AS (SELECT DISTINCT search_date FROM search_pages),
raw_listings AS MATERIALIZED (${extract_listings})
SELECT table_name, search_date, count(*) AS row_count,
       count(DISTINCT (product_category, product_name)) AS products, sum(price) AS price_total
FROM (
    SELECT 'products_filtered' AS table_name, * FROM (${listings_after_run})
    UNION ALL
    SELECT 'price_analysis', search_date, product_category, product_name, price_mean FROM (${figures_after_run})
)
GROUP BY ALL
