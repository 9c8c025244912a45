WITH once AS (
    SELECT search_date, product_category, product_name, count(*) AS listings,
           count(*) FILTER (prices > 1) AS conflicting_listings, avg(low) AS distinct_mean, median(low) AS distinct_median
    FROM (
        SELECT search_date, product_category, product_name, listing_id, min(price) AS low, count(DISTINCT price) AS prices
        FROM products_filtered GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT search_date, product_category, product_name, price_count::BIGINT AS listing_rows, listings,
       conflicting_listings, price_mean, price_median, distinct_mean, distinct_median
FROM (${analyse_prices}) JOIN once USING (search_date, product_category, product_name)
WHERE price_count > listings
