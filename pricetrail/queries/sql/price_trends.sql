WITH points AS (
    SELECT product_category, product_name, search_date, search_date - DATE '2024-01-01' AS x, ln(avg(price_median)) AS y
    FROM price_analysis WHERE price_median > 0 GROUP BY ALL
),
fits AS (
    SELECT product_category, product_name, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM points GROUP BY ALL HAVING count(*) >= 7
)
SELECT product_category, product_name, count(*) AS observed_days, max(search_date) AS last_date,
       exp(30 * slope) AS growth_30d, exp(intercept + slope * max(x)) AS trend_price,
       exp(sqrt(avg((y - intercept - slope * x) ** 2))) AS scatter
FROM points JOIN fits USING (product_category, product_name)
GROUP BY product_category, product_name, slope, intercept
