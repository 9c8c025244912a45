SELECT item_id, listing_id, search_date AS first_seen, saved_at, title, price, seller_id
FROM raw_listings
WHERE listing_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY item_id, listing_id
                           ORDER BY search_date, saved_at, price NULLS LAST, seller_id NULLS LAST, title NULLS LAST) = 1
