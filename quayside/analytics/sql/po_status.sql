WITH lines AS (
    SELECT po_id, count(*) AS line_count,
        count(*) FILTER (received_qty >= ordered_qty) AS full_lines
    FROM fct_purchase_order_lines
    GROUP BY po_id
)
SELECT po_id, coalesce(l.line_count, 0) AS line_count, coalesce(l.full_lines, 0) AS full_lines,
    CASE WHEN l.full_lines = l.line_count THEN 'closed' ELSE 'open' END AS derived_status,
    status AS source_status,
    derived_status IS DISTINCT FROM status AS differs
FROM stg_purchase_orders
LEFT JOIN lines l USING (po_id)
