SELECT page_id, result_pos, item.id AS attribute_id, listing_id,
       last(item.value_name ORDER BY place) AS attribute_value, count(*)::INT AS occurrences
FROM (
    SELECT page_id, result_pos, listing_id, unnest(attributes) AS item, generate_subscripts(attributes, 1) AS place
    FROM (${page_results})
)
WHERE item.id IS NOT NULL
GROUP BY ALL
