WITH offers AS (
    SELECT page_id, result_pos, item_id, price
    FROM (${page_results})
    WHERE http_status = 200 AND page_offset + result_pos < primary_results
      AND item_condition = 'new' AND listing_id IS NOT NULL AND price > 0
    QUALIFY row_number() OVER (PARTITION BY item_id, listing_id ORDER BY fetched_at DESC, page_id DESC, result_pos) = 1
)
SELECT item_id, attribute_id, trim(lower(a.attribute_value), ' ') AS attribute_value,
       count(*) AS listings, median(price) AS price_median, min(price) AS price_min
FROM offers JOIN (${listing_attributes}) a USING (page_id, result_pos)
WHERE a.attribute_value IS NOT NULL
GROUP BY ALL
