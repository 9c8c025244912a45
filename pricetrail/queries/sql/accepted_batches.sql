WITH RECURSIVE batches AS (
    SELECT batch_id, list(DISTINCT search_date) AS dates, row_number() OVER (ORDER BY batch_id) AS turn
    FROM staged_listings WHERE ${fits_warehouse} GROUP BY batch_id
),
loads AS (
    SELECT 0::BIGINT AS turn, NULL::BIGINT AS accepted, coalesce(list(DISTINCT search_date), []) AS taken
    FROM products_filtered
    UNION ALL
    SELECT b.turn, CASE WHEN NOT list_has_any(taken, dates) THEN batch_id END,
           CASE WHEN list_has_any(taken, dates) THEN taken ELSE list_concat(taken, dates) END
    FROM loads l JOIN batches b ON b.turn = l.turn + 1
)
SELECT accepted AS batch_id FROM loads WHERE accepted IS NOT NULL
