WITH lows AS (SELECT listing_id, search_date, min(price) AS price FROM products_filtered WHERE price > 0 GROUP BY ALL)
SELECT *, price >= low_30d AS is_false
FROM (
    SELECT d.*, max(h.search_date) AS previous_date, arg_max(h.price, h.search_date) AS previous_price,
           min(h.price) AS low_30d
    FROM lows d JOIN lows h ON h.listing_id = d.listing_id AND d.search_date - h.search_date BETWEEN 1 AND 30
    GROUP BY ALL
)
WHERE price * 10 < previous_price * 9
