SELECT search_date, item_id,
       unnest(generate_series(0, CASE WHEN primary_results > 50 THEN primary_results ELSE 0 END, 50))::INT AS page_offset,
       50 AS page_limit, primary_results, replace(search_terms, ' ', '%20') AS encoded_terms
FROM (${latest_pages}) JOIN search_config USING (item_id)
WHERE page_offset = 0
