SELECT search_date, item_id, saved_at, listing_id, title, price, seller_id, search_terms, product_category, product_name
FROM (${judged_listings})
WHERE failed_test IS NULL
