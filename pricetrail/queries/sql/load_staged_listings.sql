SELECT * FROM products_filtered
UNION ALL BY NAME
SELECT * EXCLUDE (batch_id), DATE '2024-07-01' AS load_date
FROM staged_listings
WHERE ${fits_warehouse} AND batch_id IN (${accepted_batches})
