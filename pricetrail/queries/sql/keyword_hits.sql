WITH keywords AS (${entry_keywords}),
hits AS (
    SELECT item_id, keyword, search_date, count(*) OVER (PARTITION BY row_id) AS keywords_hit
    FROM (SELECT *, row_number() OVER () AS row_id FROM raw_listings WHERE item_condition = 'new')
    JOIN keywords USING (item_id)
    WHERE CASE WHEN valid_pattern THEN regexp_matches(lower(title), keyword) END
)
SELECT item_id, keyword, valid_pattern, count(search_date) AS hit_rows,
       count(*) FILTER (keywords_hit = 1) AS sole_rows, max(search_date) AS last_hit
FROM keywords LEFT JOIN hits USING (item_id, keyword)
GROUP BY ALL
