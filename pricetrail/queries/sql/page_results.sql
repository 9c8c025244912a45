SELECT * EXCLUDE (result), result.id AS listing_id, result.title AS title, result.condition AS item_condition,
       result.price AS price, result.installments.rate AS installments_rate, result.seller.id AS seller_id,
       result.shipping.free_shipping AS shipping_free, result.attributes AS attributes
FROM (
    SELECT * EXCLUDE (response), response.paging.primary_results AS primary_results,
           unnest(response.results) AS result, (generate_subscripts(response.results, 1) - 1)::INT AS result_pos
    FROM (${parsed_pages})
)
