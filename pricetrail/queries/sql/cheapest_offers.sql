SELECT search_date, product_category, product_name, (row_number() OVER (market ORDER BY price, listing_id))::INT AS offer_rank,
       listing_id, seller_id, title, price, count(*) OVER market AS offers, price / median(price) OVER market AS median_ratio
FROM (
    SELECT * FROM products_filtered WHERE price > 0
    QUALIFY row_number() OVER (PARTITION BY search_date, product_category, product_name, listing_id
                               ORDER BY price, seller_id, title) = 1
)
WINDOW market AS (PARTITION BY search_date, product_category, product_name)
QUALIFY offer_rank <= 3
