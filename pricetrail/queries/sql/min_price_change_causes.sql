WITH days AS (
    SELECT product_category, product_name, search_date, previous_date, min(price) AS low,
           first(listing_id ORDER BY price, listing_id) AS cheapest, list(listing_id) AS listed
    FROM (${product_listing_days}) GROUP BY ALL
)
SELECT d.product_category, d.product_name, d.search_date, d.previous_date, p.low AS old_min, d.low AS new_min,
       CASE WHEN d.low < p.low THEN d.cheapest ELSE p.cheapest END AS listing_id,
       CASE WHEN d.low < p.low THEN if(list_contains(p.listed, d.cheapest), 'price_cut', 'new_listing')
            ELSE if(list_contains(d.listed, p.cheapest), 'price_rise', 'listing_gone') END AS cause
FROM days d
JOIN days p ON p.product_category = d.product_category AND p.product_name = d.product_name
           AND p.search_date = d.previous_date
WHERE d.low <> p.low
