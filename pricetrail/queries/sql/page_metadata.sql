SELECT page_id, search_date, item_id, page_offset, http_status, readable, response.site_id AS site_id,
       response.query AS query_text, response.paging.total AS total_results,
       response.paging.primary_results AS primary_results, len(response.results)::INT AS result_count
FROM (${parsed_pages})
