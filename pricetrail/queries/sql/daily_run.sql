WITH run_dates AS (SELECT max(search_date) FROM search_pages),
raw_listings AS MATERIALIZED (${extract_listings})
SELECT * FROM (${alerts_after_run})
