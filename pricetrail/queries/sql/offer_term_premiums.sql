SELECT product_category, coalesce(item_condition = 'new', false) AS is_new,
       coalesce(installments_rate = 0, false) AS interest_free, coalesce(shipping_free, false) AS free_shipping,
       count(*) AS listing_rows, median(ratio) AS median_ratio
FROM (
    SELECT *, price / median(price) OVER (PARTITION BY search_date, item_id) AS ratio
    FROM raw_listings JOIN search_config USING (item_id)
    WHERE price > 0 AND product_category IS NOT NULL
)
GROUP BY ALL
