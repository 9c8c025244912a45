SELECT * FROM price_analysis
UNION ALL BY NAME
SELECT *, DATE '2024-07-01' AS load_date
FROM (${analyse_prices})
WHERE search_date NOT IN (SELECT search_date FROM price_analysis)
