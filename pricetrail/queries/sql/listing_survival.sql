WITH lives AS (
    SELECT product_category, (last_date - first_date)::INT AS age_days, max(last_date) OVER category - last_date > 3 AS has_ended
    FROM (
        SELECT product_category, listing_id, min(search_date) AS first_date, max(search_date) AS last_date
        FROM products_filtered GROUP BY ALL
    )
    WINDOW category AS (PARTITION BY product_category)
    QUALIFY first_date > min(first_date) OVER category
),
ages AS (
    SELECT a.product_category, a.age_days, count(*) AS at_risk, count(*) FILTER (has_ended AND l.age_days = a.age_days) AS ended
    FROM (SELECT DISTINCT product_category, age_days FROM lives WHERE has_ended) a
    JOIN lives l ON l.product_category = a.product_category AND l.age_days >= a.age_days
    GROUP BY ALL
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY product_category ORDER BY age_days) AS survival FROM ages
