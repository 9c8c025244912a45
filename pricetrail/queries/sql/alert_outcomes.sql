WITH alerts AS (${backfill_alerts}),
later AS (
    SELECT a.search_date, product_category, product_name, alert_type,
           median(CASE alert_type WHEN 'count' THEN price_count WHEN 'mean' THEN price_mean
                                  WHEN 'median' THEN price_median ELSE price_min END) AS later_value
    FROM (SELECT DISTINCT search_date, product_category, product_name, alert_type FROM alerts) AS a
    JOIN price_analysis AS f USING (product_category, product_name)
    WHERE f.search_date - a.search_date BETWEEN 1 AND 7
    GROUP BY ALL
),
judged AS (
    SELECT *, abs(later_value - old_value) - abs(later_value - new_value) > 1e-6 AS has_lasted
    FROM alerts LEFT JOIN later USING (search_date, product_category, product_name, alert_type)
)
SELECT rule_id, CASE WHEN new_value > old_value THEN 'up' ELSE 'down' END AS direction, count(*) AS alerts,
       count(DISTINCT (product_category, product_name)) AS products, count(*) FILTER (has_lasted) AS lasted,
       count(*) FILTER (NOT has_lasted) AS reverted, count(*) FILTER (has_lasted IS NULL) AS undecided,
       lasted / nullif(lasted + reverted, 0) AS lasting_share
FROM judged
GROUP BY rule_id, direction
