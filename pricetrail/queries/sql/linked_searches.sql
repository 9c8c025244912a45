WITH RECURSIVE pairs AS (${search_overlap}),
links AS (SELECT item_a, item_b FROM pairs UNION ALL SELECT item_b, item_a FROM pairs),
reached AS (
    SELECT item_id, item_id AS other FROM search_config
    UNION
    SELECT item_id, item_b FROM reached JOIN links ON other = item_a
),
members AS (SELECT item_id, min(other) AS group_id FROM reached GROUP BY ALL),
sizes AS (
    SELECT group_id, count(*) AS group_size,
           count(DISTINCT (product_category, product_name))
               FILTER (product_category IS NOT NULL AND product_name IS NOT NULL) AS group_products
    FROM members JOIN search_config USING (item_id) GROUP BY ALL
)
SELECT item_id, group_id, group_size, group_products FROM members JOIN sizes USING (group_id)
