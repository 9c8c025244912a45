SELECT d.product_category, d.product_name, d.search_date, period_days, count(*) AS window_rows,
       avg(price_count) AS avg_count, avg(price_mean) AS avg_mean, avg(price_median) AS avg_median,
       avg(price_min) AS avg_min
FROM (SELECT DISTINCT product_category, product_name, search_date, unnest([1, 3, 7]) AS period_days FROM price_analysis) d
JOIN price_analysis h ON h.product_category = d.product_category AND h.product_name = d.product_name
                     AND d.search_date - h.search_date BETWEEN 0 AND period_days
GROUP BY ALL
