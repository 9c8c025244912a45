SELECT to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start, count(*) AS pages,
       count(*) FILTER (http_status IS DISTINCT FROM 200) AS failed_pages,
       count(*) FILTER (http_status = 429) AS throttled_pages,
       count(*) FILTER (http_status = 200 AND NOT readable) AS unreadable_pages,
       coalesce(sum(len(response.results)) FILTER (http_status = 200), 0)::BIGINT AS result_rows,
       (failed_pages + unreadable_pages) / pages AS failure_share
FROM (${parsed_pages})
GROUP BY hour_start
