SELECT *, response.paging.primary_results AS primary_results
FROM (${parsed_pages})
QUALIFY row_number() OVER (PARTITION BY search_date, item_id, page_offset ORDER BY fetched_at DESC, page_id DESC) = 1
