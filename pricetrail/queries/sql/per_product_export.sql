SELECT search_date, product_category, product_name, listing_id, title, price, seller_id, search_terms
FROM products_filtered
WHERE search_date = (SELECT max(search_date) FROM products_filtered)
