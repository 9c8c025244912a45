WITH found AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS listings
    FROM (SELECT DISTINCT item_id, listing_id FROM raw_listings WHERE listing_id IS NOT NULL)
    JOIN search_config USING (item_id)
),
pairs AS (
    SELECT a.item_id AS item_a, b.item_id AS item_b, a.listings AS listings_a, b.listings AS listings_b,
           count(*) AS shared_listings,
           coalesce(a.product_category = b.product_category AND a.product_name = b.product_name, false) AS same_product
    FROM found a JOIN found b ON a.listing_id = b.listing_id AND a.item_id < b.item_id
    GROUP BY ALL
)
SELECT * EXCLUDE (same_product), shared_listings / (listings_a + listings_b - shared_listings) AS overlap, same_product
FROM pairs
