SELECT item_id, keyword, try(regexp_matches('', keyword)) IS NOT NULL AS valid_pattern
FROM (SELECT DISTINCT item_id, unnest(keywords) AS keyword FROM search_config)
WHERE keyword IS NOT NULL
