SELECT search_date, item_id, count(*) AS prices, price_median, price_stddev,
       count(*) FILTER (reason = 'outliers' AND price < price_median) AS low_outliers,
       count(*) FILTER (reason = 'outliers' AND price > price_median) AS high_outliers,
       min(price) FILTER (reason IS NULL) AS lowest_kept, max(price) FILTER (reason IS NULL) AS highest_kept
FROM (${judged_listings})
WHERE failed_test IS NULL AND price IS NOT NULL
GROUP BY ALL
