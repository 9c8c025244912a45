WITH counts AS (
    SELECT search_date, item_id, count(saved_at) AS listing_rows,
           count(DISTINCT listing_id) AS listings, count(DISTINCT seller_id) AS sellers
    FROM (SELECT item_id, unnest((SELECT list(DISTINCT search_date) FROM raw_listings)) AS search_date FROM search_config)
    LEFT JOIN raw_listings USING (search_date, item_id)
    GROUP BY ALL
)
SELECT *, lag(listing_rows) OVER (PARTITION BY item_id ORDER BY search_date) AS previous_rows,
       coalesce(listing_rows = 0 AND previous_rows > 0, false) AS went_empty
FROM counts
