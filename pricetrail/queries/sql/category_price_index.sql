WITH lows AS (
    SELECT *, dense_rank() OVER (PARTITION BY product_category ORDER BY search_date) AS day_no
    FROM (SELECT product_category, search_date, listing_id, min(price) AS price FROM products_filtered WHERE price > 0 GROUP BY ALL)
),
links AS (
    SELECT d.product_category, d.search_date, count(p.price) AS matched_listings,
           coalesce(geomean(d.price / p.price), 1) AS price_link
    FROM lows d
    LEFT JOIN lows p ON p.product_category = d.product_category AND p.listing_id = d.listing_id AND p.day_no = d.day_no - 1
    GROUP BY ALL
)
SELECT *, 100 * product(price_link) OVER (PARTITION BY product_category ORDER BY search_date) AS price_index FROM links
