WITH cells AS (
    SELECT batch_id,
           unnest(['listing_id', 'title', 'price', 'seller_id', 'search_date', 'search_terms', 'product_category',
                   'product_name']) AS column_name,
           unnest([listing_id, title, price::VARCHAR, seller_id, search_date::VARCHAR, search_terms, product_category,
                   product_name]) AS cell,
           unnest([50, 256, NULL, 50, NULL, 256, 50, 100]) AS byte_limit
    FROM staged_listings
)
SELECT batch_id, column_name, count(*) AS row_count, count(*) FILTER (cell IS NULL) AS null_rows,
       count(*) FILTER (strlen(cell) > byte_limit) AS too_long_rows,
       (max(strlen(cell)) FILTER (byte_limit IS NOT NULL))::INT AS max_bytes, null_rows + too_long_rows = 0 AS passed
FROM cells
GROUP BY batch_id, column_name
