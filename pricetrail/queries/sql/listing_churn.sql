WITH lows AS (${product_listing_days}),
sizes AS (SELECT product_category, product_name, search_date AS previous_date, count(*) AS size FROM lows GROUP BY 1, 2, 3)
SELECT d.product_category, d.product_name, d.search_date, d.previous_date, count(*) AS listings,
       count(*) - count(p.price) AS new_listings, min(size) - count(p.price) AS gone_listings,
       count(*) FILTER (d.price > p.price) AS dearer, count(*) FILTER (d.price < p.price) AS cheaper,
       count(*) FILTER (d.price = p.price) AS unchanged
FROM lows d
JOIN sizes USING (product_category, product_name, previous_date)
LEFT JOIN lows p ON p.product_category = d.product_category AND p.product_name = d.product_name
                AND p.listing_id = d.listing_id AND p.search_date = d.previous_date
GROUP BY ALL
