WITH latest AS (${latest_pages}),
tries AS (SELECT search_date, item_id, page_offset, count(*) AS fetches FROM search_pages GROUP BY ALL),
planned AS (
    SELECT search_date, item_id,
           unnest(generate_series(0, CASE WHEN primary_results > 50 THEN primary_results ELSE 0 END, 50))::INT AS page_offset
    FROM (SELECT DISTINCT search_date FROM search_pages) CROSS JOIN (SELECT item_id FROM search_config)
    LEFT JOIN (FROM latest WHERE page_offset = 0) USING (search_date, item_id)
)
SELECT search_date, item_id, page_offset, 50 AS page_limit, replace(search_terms, ' ', '%20') AS encoded_terms,
       CASE WHEN page_id IS NULL THEN 'missing' ELSE 'failed' END AS reason, coalesce(fetches, 0) AS fetches
FROM planned
JOIN search_config USING (item_id)
LEFT JOIN latest USING (search_date, item_id, page_offset)
LEFT JOIN tries USING (search_date, item_id, page_offset)
WHERE http_status IS DISTINCT FROM 200 OR response.results IS NULL
