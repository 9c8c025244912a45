SELECT item_id, price_limit, count(kept) AS kept_rows, count(*) - count(kept) AS dropped_rows,
       avg(kept) AS price_mean, median(kept) AS price_median, min(kept) AS price_min
FROM (
    SELECT item_id, price_limit, CASE WHEN price < price_limit AND shipping_free THEN NULL ELSE price END AS kept
    FROM (SELECT *, unnest([0, 4000, 8000, 16000, 32000]) AS price_limit FROM raw_listings)
    WHERE item_condition = 'new' AND price IS NOT NULL
)
GROUP BY ALL
