SELECT *, concat_ws('; ',
    'listing_id is ' || CASE WHEN listing_id IS NULL THEN 'null' WHEN strlen(listing_id) > 50 THEN 'too long' END,
    'title is ' || CASE WHEN title IS NULL THEN 'null' WHEN strlen(title) > 256 THEN 'too long' END,
    'price is ' || CASE WHEN price IS NULL THEN 'null' END,
    'seller_id is ' || CASE WHEN seller_id IS NULL THEN 'null' WHEN strlen(seller_id) > 50 THEN 'too long' END,
    'search_terms is ' || CASE WHEN search_terms IS NULL THEN 'null' WHEN strlen(search_terms) > 256 THEN 'too long' END,
    'product_category is '
        || CASE WHEN product_category IS NULL THEN 'null' WHEN strlen(product_category) > 50 THEN 'too long' END,
    'product_name is ' || CASE WHEN product_name IS NULL THEN 'null' WHEN strlen(product_name) > 100 THEN 'too long' END
) AS reason
FROM staged_listings
WHERE (${fits_warehouse}) IS NOT TRUE
