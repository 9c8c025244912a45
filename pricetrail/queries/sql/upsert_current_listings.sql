SELECT listing_id, min(search_date) OVER listing AS first_seen, search_date AS last_seen, title, price, seller_id,
       min(price) OVER listing AS lowest_price, max(price) OVER listing AS highest_price
FROM (SELECT * FROM products_filtered UNION ALL BY NAME SELECT * FROM staged_listings)
WHERE listing_id IS NOT NULL AND price IS NOT NULL
WINDOW listing AS (PARTITION BY listing_id)
QUALIFY row_number() OVER (listing ORDER BY search_date DESC, price, seller_id NULLS LAST, title NULLS LAST) = 1
