WITH stages AS (
    SELECT search_date, 'pages' AS stage, NULL::DATE AS load_date FROM search_pages
    UNION ALL SELECT search_date, 'raw', NULL FROM raw_listings
    UNION ALL SELECT search_date, 'staged', NULL FROM staged_listings
    UNION ALL SELECT search_date, 'stored', load_date FROM products_filtered
    UNION ALL SELECT search_date, 'figures', load_date FROM price_analysis
),
calendar AS (SELECT unnest(generate_series(min(search_date), max(search_date), INTERVAL 1 DAY))::DATE AS search_date FROM stages)
SELECT search_date, count(*) FILTER (stage = 'pages') AS page_rows, count(*) FILTER (stage = 'raw') AS raw_rows,
       count(*) FILTER (stage = 'staged') AS staged_rows, count(*) FILTER (stage = 'stored') AS stored_rows,
       count(*) FILTER (stage = 'figures') AS figure_rows,
       CASE WHEN figure_rows > 0 THEN 'done' WHEN stored_rows > 0 THEN 'analyse' WHEN staged_rows > 0 THEN 'load'
            WHEN raw_rows > 0 THEN 'filter' WHEN page_rows > 0 THEN 'extract' ELSE 'lost' END AS next_step,
       max(load_date - search_date)::INT AS load_lag_days
FROM calendar LEFT JOIN stages USING (search_date)
GROUP BY search_date
