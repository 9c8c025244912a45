WITH updated AS MATERIALIZED (${figures_after_run})
SELECT * FROM (WITH price_analysis AS (FROM updated) SELECT * FROM (${backfill_alerts}))
WHERE search_date IN (FROM run_dates)
