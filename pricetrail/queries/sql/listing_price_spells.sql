WITH lows AS (SELECT listing_id, search_date, min(price) AS price FROM products_filtered GROUP BY ALL),
spells AS (
    SELECT listing_id, price, min(search_date) AS valid_from, max(search_date) AS last_seen, count(*) AS days_seen
    FROM (
        SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY search_date)
                  - row_number() OVER (PARTITION BY listing_id, price ORDER BY search_date) AS spell
        FROM lows
    )
    GROUP BY listing_id, price, spell
)
SELECT listing_id, valid_from, lead(valid_from) OVER history AS valid_to, last_seen, price,
       lag(price) OVER history AS previous_price, days_seen
FROM spells
WINDOW history AS (PARTITION BY listing_id ORDER BY valid_from)
