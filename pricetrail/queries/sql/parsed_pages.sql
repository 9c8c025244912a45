SELECT * EXCLUDE (body), coalesce(json_valid(body), false) AS readable,
       from_json(CASE WHEN json_valid(body) THEN body END, '{
           "site_id": "VARCHAR", "query": "VARCHAR",
           "paging": {"total": "INTEGER", "primary_results": "INTEGER"},
           "results": [{"id": "VARCHAR", "title": "VARCHAR", "condition": "VARCHAR", "price": "DOUBLE",
                        "installments": {"rate": "DOUBLE"}, "seller": {"id": "VARCHAR"},
                        "shipping": {"free_shipping": "BOOLEAN"},
                        "attributes": [{"id": "VARCHAR", "value_name": "VARCHAR"}]}]}') AS response
FROM search_pages
