WITH bids AS (
    SELECT *, median(price) OVER market AS usual, min(price) OVER market AS lowest, count(*) OVER market AS sellers
    FROM (
        SELECT search_date, product_category, product_name, seller_id, min(price) AS price
        FROM products_filtered WHERE price > 0 GROUP BY ALL
    )
    WINDOW market AS (PARTITION BY search_date, product_category, product_name)
)
SELECT seller_id, count(*) AS markets, count(DISTINCT (product_category, product_name)) AS products,
       count(*) FILTER (price = lowest) AS cheapest_markets, median(price / usual) AS median_ratio
FROM bids
WHERE sellers >= 2
GROUP BY seller_id
