WITH shares AS (
    SELECT *, own / sum(own) OVER (PARTITION BY week_start, product_category, product_name) AS part
    FROM (
        SELECT date_trunc('week', search_date)::DATE AS week_start, product_category, product_name, seller_id,
               count(DISTINCT listing_id) AS own
        FROM products_filtered GROUP BY ALL
    )
)
SELECT week_start, product_category, product_name, sum(own)::BIGINT AS offers, count(*) AS sellers,
       sum(part * part) AS concentration, first(seller_id ORDER BY own DESC, seller_id) AS top_seller, max(part) AS top_share
FROM shares
GROUP BY ALL
