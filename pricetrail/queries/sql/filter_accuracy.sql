WITH verdicts AS (
    SELECT item_id, listing_id, verdict = 'single' AS is_single
    FROM listing_reviews
    WHERE verdict IN ('single', 'bundle', 'accessory', 'unrelated')
    QUALIFY row_number() OVER (PARTITION BY item_id, listing_id ORDER BY reviewed_on DESC, review_id DESC) = 1
)
SELECT item_id, count(DISTINCT listing_id) AS offers,
       count(*) FILTER (is_single AND reason IS NULL) AS single_kept,
       count(*) FILTER (is_single AND reason IS NOT NULL) AS single_removed,
       count(*) FILTER (NOT is_single AND reason IS NULL) AS other_kept,
       count(*) FILTER (NOT is_single AND reason IS NOT NULL) AS other_removed,
       single_kept / nullif(single_kept + other_kept, 0) AS kept_purity,
       single_kept / nullif(single_kept + single_removed, 0) AS single_recall
FROM (${judged_listings}) JOIN verdicts USING (item_id, listing_id)
WHERE reason IS NULL OR reason IN ('by_keyword', 'outliers')
GROUP BY item_id
