SELECT rule_id, product_category, product_name, min(search_date) AS first_date, max(search_date) AS last_date,
       (last_date - first_date + 1)::INT AS episode_days, max(variation) AS peak_variation
FROM (
    SELECT *, search_date - (dense_rank() OVER days)::INT AS episode
    FROM (${backfill_alerts})
    WINDOW days AS (PARTITION BY rule_id, product_category, product_name ORDER BY search_date)
)
GROUP BY rule_id, product_category, product_name, episode
