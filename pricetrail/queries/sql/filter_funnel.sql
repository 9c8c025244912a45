SELECT search_date, item_id, count(*) AS found_rows, count(*) FILTER (reason = 'not_new') AS not_new,
       count(*) FILTER (reason = 'by_keyword') AS by_keyword, count(*) FILTER (reason = 'by_shipping') AS by_shipping,
       count(*) FILTER (reason = 'by_installments') AS by_installments,
       count(*) FILTER (reason = 'outliers') AS outliers, count(*) FILTER (reason IS NULL) AS kept_rows
FROM (${judged_listings})
GROUP BY ALL
