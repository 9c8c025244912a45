SELECT search_date, item_id, search_terms, product_category, product_name, len(keywords)::INT AS keyword_count,
       listing_id, title, item_condition, price, installments_rate, seller_id, shipping_free
FROM raw_listings JOIN search_config USING (item_id)
