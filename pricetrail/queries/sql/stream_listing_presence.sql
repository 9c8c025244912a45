WITH gaps AS (
    SELECT *, search_date - lag(search_date) OVER (PARTITION BY listing_id ORDER BY search_date) AS gap
    FROM raw_listings WHERE listing_id IS NOT NULL
)
SELECT listing_id, min(search_date) AS first_date, max(search_date) AS last_date, count(*) AS sightings,
       min(price) AS lowest_price, max(price) AS highest_price,
       (SELECT max(search_date) FROM raw_listings) - last_date <= 3 AS is_open
FROM (SELECT *, count(*) FILTER (gap > 3) OVER (PARTITION BY listing_id ORDER BY search_date) AS period_no FROM gaps)
GROUP BY listing_id, period_no
