WITH compared AS (
    SELECT product_category, product_name, search_date, period_days AS alert_period,
           unnest(['count', 'mean', 'median', 'min']) AS alert_type,
           unnest([price_count, price_mean, price_median, price_min]) AS new_value,
           unnest([avg_count, avg_mean, avg_median, avg_min]) AS old_value
    FROM price_analysis JOIN (${trailing_averages}) USING (product_category, product_name, search_date)
),
tried AS (
    SELECT *, CASE WHEN new_value = 0 THEN old_value <> 0
                   ELSE abs(old_value - new_value) / new_value - alert_threshold > 1e-9 END AS fires
    FROM (SELECT *, unnest([0.001, 0.03, 0.05, 0.1, 0.2])::DOUBLE AS alert_threshold FROM compared)
)
SELECT alert_type, alert_period, alert_threshold, count(*) FILTER (fires) AS alerts,
       count(DISTINCT (product_category, product_name)) FILTER (fires) AS alerted_products,
       count(DISTINCT search_date) FILTER (fires) AS alerted_dates, alerts / count(*) AS alert_share
FROM tried
GROUP BY alert_type, alert_period, alert_threshold
