WITH wrong_dates AS (
    SELECT DISTINCT search_date
    FROM (${figures_reconciliation})
    WHERE (count_ok AND mean_ok AND median_ok AND min_ok) IS NOT TRUE
)
SELECT * FROM price_analysis WHERE search_date NOT IN (FROM wrong_dates)
UNION ALL BY NAME
SELECT *, DATE '2024-07-01' AS load_date FROM (${analyse_prices}) WHERE search_date IN (FROM wrong_dates)
