WITH placed AS (
    SELECT CASE WHEN max(search_date) OVER () - search_date > 30 THEN 'archive' ELSE 'table' END AS stored_in, *
    FROM products_filtered
),
figures AS (
    SELECT search_date, product_category, product_name, count(*) AS figure_rows, avg(price_median) AS day_median
    FROM (${load_price_analysis})
    WHERE search_date IN (SELECT search_date FROM price_analysis UNION SELECT search_date FROM placed WHERE stored_in = 'archive')
    GROUP BY ALL
)
SELECT placed.*, coalesce(figure_rows, 0) AS figure_rows, day_median
FROM placed LEFT JOIN figures USING (search_date, product_category, product_name)
