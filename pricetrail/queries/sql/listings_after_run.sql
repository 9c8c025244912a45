SELECT search_date, product_category, product_name, price FROM products_filtered
UNION ALL
SELECT search_date, product_category, product_name, price
FROM (${filter_listings})
WHERE ${fits_warehouse}
  AND search_date IN (FROM run_dates) AND search_date NOT IN (SELECT search_date FROM products_filtered)
