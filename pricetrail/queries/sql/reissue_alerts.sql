WITH runs AS (
    SELECT false AS is_after, * FROM (${backfill_alerts}) UNION ALL SELECT true, * FROM (${alerts_prior_days})
),
compared AS (
    SELECT search_date, rule_id, product_category, product_name,
           count(*) FILTER (NOT is_after) AS alerts_before, count(*) FILTER (is_after) AS alerts_after,
           max(variation) FILTER (NOT is_after) AS variation_before, max(variation) FILTER (is_after) AS variation_after
    FROM runs
    GROUP BY ALL
)
SELECT *, CASE WHEN alerts_before = 0 THEN 'raised' WHEN alerts_after = 0 THEN 'withdrawn' ELSE 'kept' END AS outcome,
       (sum(alerts_after) OVER (PARTITION BY search_date))::BIGINT AS message_blocks
FROM compared
