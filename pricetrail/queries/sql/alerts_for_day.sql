SELECT * FROM (${backfill_alerts}) WHERE search_date = (SELECT max(search_date) FROM price_analysis)
