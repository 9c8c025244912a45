WITH newest AS (
    SELECT * FROM staged_listings WHERE ${fits_warehouse}
    QUALIFY batch_id = max(batch_id) OVER (PARTITION BY search_date)
)
SELECT * FROM products_filtered WHERE search_date NOT IN (SELECT search_date FROM newest)
UNION ALL BY NAME
SELECT * EXCLUDE (batch_id), DATE '2024-07-01' AS load_date FROM newest
