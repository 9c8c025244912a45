WITH lows AS (
    SELECT product_category, product_name, search_date, min(price_min) AS new_low
    FROM price_analysis WHERE price_min > 0 GROUP BY ALL
)
SELECT *, (search_date - previous_date)::INT AS days_standing, new_low / previous_low AS low_ratio
FROM (
    SELECT d.*, min(h.new_low) AS previous_low, first(h.search_date ORDER BY h.new_low, h.search_date) AS previous_date
    FROM lows d
    JOIN lows h ON h.product_category = d.product_category AND h.product_name = d.product_name
               AND h.search_date < d.search_date
    GROUP BY ALL
)
WHERE new_low < previous_low
