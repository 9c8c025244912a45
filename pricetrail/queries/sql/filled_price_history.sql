WITH firsts AS (
    SELECT * FROM price_analysis
    QUALIFY row_number() OVER (PARTITION BY product_category, product_name, search_date
                               ORDER BY load_date, price_count, price_mean, price_median, price_min) = 1
),
calendar AS (
    SELECT product_category, product_name,
           unnest(generate_series(min(search_date), max(search_date), INTERVAL 1 DAY))::DATE AS search_date
    FROM price_analysis GROUP BY product_category, product_name
)
SELECT c.*, f.search_date AS source_date, (c.search_date - f.search_date)::INT AS age_days,
       CASE WHEN age_days <= 7 THEN price_count END AS price_count,
       CASE WHEN age_days <= 7 THEN price_mean END AS price_mean,
       CASE WHEN age_days <= 7 THEN price_median END AS price_median,
       CASE WHEN age_days <= 7 THEN price_min END AS price_min
FROM calendar c
ASOF JOIN firsts f ON f.product_category = c.product_category AND f.product_name = c.product_name
                  AND c.search_date >= f.search_date
