WITH latest AS (${latest_pages})
SELECT r.search_date, r.item_id, r.page_offset, result_pos, listing_id, title, item_condition, price,
       installments_rate, seller_id, shipping_free
FROM (${page_results}) r
JOIN latest f ON f.search_date = r.search_date AND f.item_id = r.item_id AND f.page_offset = 0 AND f.readable
WHERE r.page_id IN (SELECT page_id FROM latest)
  AND r.item_id IN (SELECT item_id FROM search_config)
  AND CASE WHEN f.primary_results > 50 THEN r.page_offset = 0 OR r.page_offset > 0 AND r.http_status = 200
           ELSE r.page_offset = 0 AND (f.primary_results IS NULL OR result_pos < f.primary_results) END
