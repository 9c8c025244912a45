WITH folded AS (
    SELECT item_id, strip_accents(lower(title)) AS title,
           list_filter(string_split(strip_accents(lower(search_terms)), ' '), lambda word: word <> '') AS words
    FROM raw_listings JOIN search_config USING (item_id)
)
SELECT item_id, count(*) AS listing_rows,
       count(*) FILTER (len(list_filter(words, lambda word: contains(title, word))) = len(words)) AS matching_rows,
       matching_rows / listing_rows AS match_share
FROM folded
WHERE len(words) > 0
GROUP BY item_id
