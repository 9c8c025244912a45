WITH run_dates AS (SELECT DISTINCT search_date FROM raw_listings)
SELECT * FROM (${alerts_after_run})
