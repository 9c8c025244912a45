SELECT item_id, row_number() OVER (ORDER BY item_id) - 1 AS file_pos, coalesce(len(keywords), 0)::INT AS keyword_count,
       coalesce(trim(search_terms, ' ') = '' OR trim(product_category, ' ') = '' OR trim(product_name, ' ') = ''
                OR keywords IS NULL, true) AS missing_field,
       coalesce(strlen(search_terms) > 256 OR strlen(product_category) > 50 OR strlen(product_name) > 100, false) AS too_long,
       coalesce(len(list_filter(keywords, lambda word: word IS NULL OR word = '')) > 0, false)
           OR item_id IN (SELECT item_id FROM (${entry_keywords}) WHERE NOT valid_pattern) AS bad_keyword,
       coalesce(len(list_filter(keywords, lambda word: word <> lower(word))) > 0, false) AS upper_case_keyword,
       row_number() OVER (PARTITION BY search_terms, product_category, product_name ORDER BY item_id) > 1 AS repeated_entry
FROM search_config
