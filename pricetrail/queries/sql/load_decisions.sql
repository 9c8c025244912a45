WITH good AS (SELECT batch_id, search_date FROM staged_listings WHERE ${fits_warehouse}),
taken AS (
    SELECT DISTINCT search_date, NULL::BIGINT AS taken_by FROM products_filtered
    UNION
    SELECT search_date, batch_id FROM good WHERE batch_id IN (${accepted_batches})
),
conflicts AS (
    SELECT batch_id, search_date AS taken_date, taken_by
    FROM good JOIN taken USING (search_date)
    WHERE taken_by IS NULL OR taken_by < batch_id
    QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY search_date) = 1
),
sizes AS (
    SELECT batch_id, count(*) FILTER (${fits_warehouse}) AS good_rows, count(*) - good_rows AS bad_rows
    FROM staged_listings GROUP BY batch_id
)
SELECT batch_id, good_rows, bad_rows,
       CASE WHEN good_rows = 0 THEN 'empty' WHEN taken_date IS NULL THEN 'accepted' ELSE 'refused' END AS decision,
       taken_date, taken_by
FROM sizes LEFT JOIN conflicts USING (batch_id)
