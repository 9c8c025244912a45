WITH fetched AS (
    SELECT search_date, product_category, product_name, count(*) FILTER (is_complete) AS complete
    FROM (${fetch_completeness}) JOIN search_config USING (item_id) GROUP BY ALL
),
configured AS (SELECT product_category, product_name, count(*) AS searches FROM search_config GROUP BY ALL)
SELECT search_date, product_category, product_name, rule_id, alert_type, variation, searches,
       searches - coalesce(complete, 0) AS incomplete_searches
FROM (${backfill_alerts})
JOIN configured USING (product_category, product_name)
LEFT JOIN fetched USING (search_date, product_category, product_name)
WHERE incomplete_searches > 0 AND search_date IN (SELECT search_date FROM search_pages)
