WITH days AS (
    SELECT *, (search_date - lag(search_date) OVER history)::INT AS gap_days
    FROM (${day_values})
    WINDOW history AS (PARTITION BY product_category, product_name ORDER BY search_date)
)
SELECT d.*, sum(h.day_value * coalesce(1 - pow(0.7, h.gap_days), 1) * pow(0.7, d.search_date - h.search_date)) AS smoothed
FROM days d
JOIN days h ON h.product_category = d.product_category AND h.product_name = d.product_name
           AND h.search_date <= d.search_date
GROUP BY ALL
