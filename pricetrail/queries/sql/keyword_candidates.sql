WITH taken AS (
    SELECT item_id, title, price, median(price) OVER (PARTITION BY search_date, item_id) AS usual
    FROM (${judged_listings})
    WHERE item_condition = 'new' AND title IS NOT NULL AND price > 0 AND has_keyword IS NULL
),
counted AS (
    SELECT item_id, word, count(*) AS word_rows, count(*) FILTER (price > 1.5 * usual OR price < usual / 2) AS odd_rows
    FROM (SELECT *, unnest(list_distinct(regexp_extract_all(lower(title), '\p{L}+'))) AS word FROM taken)
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY odd_rows DESC, word))::INT AS word_rank,
       word, word_rows, odd_rows
FROM counted
WHERE odd_rows >= 5 AND odd_rows * 5 >= word_rows * 4
QUALIFY word_rank <= 5
