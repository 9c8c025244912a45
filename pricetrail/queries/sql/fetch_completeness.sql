WITH latest AS (${latest_pages}),
searches AS (SELECT search_date, item_id, count(*) AS fetches FROM search_pages GROUP BY ALL),
planned AS (
    SELECT search_date, item_id, true AS is_planned,
           unnest(generate_series(0, CASE WHEN primary_results > 50 THEN primary_results ELSE 0 END, 50)) AS page_offset
    FROM searches LEFT JOIN (FROM latest WHERE page_offset = 0) USING (search_date, item_id)
),
judged AS (
    SELECT search_date, item_id,
           CASE WHEN is_planned IS NULL THEN 'unplanned' WHEN page_id IS NULL THEN 'missing'
                WHEN http_status = 200 AND response.results IS NOT NULL THEN 'good' ELSE 'failed' END AS state
    FROM planned FULL JOIN latest USING (search_date, item_id, page_offset)
)
SELECT search_date, item_id, fetches, count(*) FILTER (state <> 'unplanned') AS planned_pages,
       count(*) FILTER (state = 'good') AS good_pages, count(*) FILTER (state = 'failed') AS failed_pages,
       count(*) FILTER (state = 'missing') AS missing_pages, count(*) FILTER (state = 'unplanned') AS unplanned_pages,
       good_pages = planned_pages AS is_complete
FROM judged JOIN searches USING (search_date, item_id)
GROUP BY search_date, item_id, fetches
