SELECT page_id, result_pos, search_date, item_id, fetched_at, page_offset + result_pos < primary_results AS is_primary,
       listing_id, title, item_condition, price, installments_rate, seller_id, shipping_free
FROM (${page_results})
WHERE page_offset = 0 OR http_status = 200
