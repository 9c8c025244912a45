WITH excluded_titles AS (
    SELECT DISTINCT item_id, title, true AS has_keyword
    FROM (SELECT DISTINCT item_id, title FROM raw_listings) JOIN (${entry_keywords}) USING (item_id)
    WHERE CASE WHEN valid_pattern THEN regexp_matches(lower(title), keyword) END
),
tested AS (
    SELECT *, CASE WHEN item_condition IS DISTINCT FROM 'new' THEN 'not_new' WHEN has_keyword THEN 'by_keyword'
                   WHEN price < 8000 AND shipping_free THEN 'by_shipping'
                   WHEN installments_rate = 0 THEN 'by_installments' END AS failed_test
    FROM raw_listings JOIN search_config USING (item_id) LEFT JOIN excluded_titles USING (item_id, title)
),
bounds AS (
    SELECT search_date, item_id, median(price) AS price_median, stddev_samp(price) AS price_stddev
    FROM tested WHERE failed_test IS NULL GROUP BY ALL
)
SELECT *, coalesce(failed_test,
                   CASE WHEN abs(price - price_median) > 2.000000001 * price_stddev THEN 'outliers' END) AS reason
FROM tested LEFT JOIN bounds USING (search_date, item_id)
