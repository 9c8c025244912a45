WITH stored_figures AS (
    SELECT search_date, product_category, product_name, count(*) AS copies, min(price_count) AS price_count,
           min(price_mean) AS price_mean, min(price_median) AS price_median, min(price_min) AS price_min
    FROM price_analysis WHERE search_date IN (SELECT search_date FROM products_filtered) GROUP BY ALL
)
SELECT search_date, product_category, product_name,
       coalesce(l.price_count, 0)::BIGINT AS listing_rows, coalesce(copies, 0) AS figure_rows,
       CASE WHEN figure_rows = 0 THEN 'missing' WHEN listing_rows = 0 THEN 'surplus'
            WHEN figure_rows > 1 THEN 'doubled' ELSE 'compared' END AS verdict,
       CASE WHEN verdict = 'compared' THEN l.price_count = s.price_count END AS count_ok,
       CASE WHEN verdict = 'compared' THEN abs(l.price_mean - s.price_mean) < 0.001 END AS mean_ok,
       CASE WHEN verdict = 'compared' THEN abs(l.price_median - s.price_median) < 0.001 END AS median_ok,
       CASE WHEN verdict = 'compared' THEN abs(l.price_min - s.price_min) < 0.001 END AS min_ok
FROM (${analyse_prices}) l FULL JOIN stored_figures s USING (search_date, product_category, product_name)
