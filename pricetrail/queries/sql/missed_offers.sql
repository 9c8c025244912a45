WITH titles AS (
    SELECT DISTINCT title, regexp_extract_all(strip_accents(lower(title)), '[\p{L}\p{Nd}]+') AS words FROM raw_listings
),
entries AS (
    SELECT item_id, regexp_extract_all(strip_accents(lower(search_terms)), '[\p{L}\p{Nd}]+') AS wanted FROM search_config
),
fitting AS (
    SELECT entries.item_id, listing_id, search_date, raw_listings.item_id AS found_by, price
    FROM titles JOIN entries ON len(wanted) > 0 AND list_has_all(words, wanted) JOIN raw_listings USING (title)
    WHERE listing_id IS NOT NULL
)
SELECT item_id, listing_id, count(DISTINCT search_date) AS missed_days, max(search_date) AS last_missed,
       min(found_by) AS found_by, min(price) AS lowest_price, bool_or(was_found IS NOT NULL) AS ever_found
FROM fitting
ANTI JOIN raw_listings USING (item_id, listing_id, search_date)
LEFT JOIN (SELECT DISTINCT item_id, listing_id, true AS was_found FROM raw_listings) USING (item_id, listing_id)
GROUP BY ALL
