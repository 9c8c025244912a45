SELECT product_category, product_name, search_date, day_value, baseline, history_days,
       (day_value - baseline) / nullif(greatest(1.4826 * deviation, 0.01 * abs(baseline)), 0) AS score
FROM (
    SELECT d.*, median(h.day_value) AS baseline, count(*) AS history_days, mad(h.day_value) AS deviation
    FROM (${day_values}) d
    JOIN (${day_values}) h ON h.product_category = d.product_category AND h.product_name = d.product_name
                          AND d.search_date - h.search_date BETWEEN 1 AND 28
    GROUP BY ALL
)
WHERE history_days >= 7 AND abs(score) - 3.5 > 1e-9
