WITH loaded AS (SELECT * FROM (${listings_after_run}) WHERE search_date IN (FROM run_dates))
SELECT * FROM (WITH products_filtered AS (FROM loaded) SELECT * FROM (${load_price_analysis}))
