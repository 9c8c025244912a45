SELECT search_date, item_id, listing_id, title, price, seller_id, search_terms, product_category, product_name
FROM (${judged_listings})
WHERE reason IS NULL
