strlen(listing_id) <= 50 AND strlen(seller_id) <= 50 AND strlen(product_category) <= 50
AND strlen(product_name) <= 100 AND strlen(title) <= 256 AND strlen(search_terms) <= 256 AND price IS NOT NULL
