(r.product_category = 'all' OR r.product_category = f.product_category)
AND (r.product_name = 'all' OR r.product_name = f.product_name)
