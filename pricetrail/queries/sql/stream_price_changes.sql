SELECT listing_id, search_date, lag(search_date) OVER history AS previous_date, lag(price) OVER history AS previous_price,
       price, price / previous_price AS price_ratio
FROM (
    SELECT listing_id, search_date, min(price) AS price
    FROM raw_listings WHERE listing_id IS NOT NULL AND price > 0 GROUP BY ALL
)
WINDOW history AS (PARTITION BY listing_id ORDER BY search_date)
QUALIFY price <> previous_price
