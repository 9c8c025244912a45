WITH weeks AS (
    SELECT date_trunc('week', search_date)::DATE AS week_start, product_category, product_name,
           avg(price_median) AS week_price
    FROM price_analysis WHERE price_median > 0 GROUP BY ALL
),
moves AS (
    SELECT w.*, p.week_price AS previous_price, w.week_price / p.week_price AS price_ratio,
           round(price_ratio, 9) AS rounded, CASE WHEN rounded > 1 THEN 'up' ELSE 'down' END AS direction
    FROM weeks w
    JOIN weeks p ON p.product_category = w.product_category AND p.product_name = w.product_name
                AND p.week_start = w.week_start - 7
)
SELECT week_start, product_category, direction,
       (row_number() OVER (PARTITION BY week_start, product_category, direction
                           ORDER BY abs(rounded - 1) DESC, product_name))::INT AS mover_rank,
       product_name, week_price, previous_price, price_ratio
FROM moves
WHERE rounded <> 1
QUALIFY mover_rank <= 5
