WITH closures AS (
    SELECT o.*, max(s.received_date) AS closure_date
    FROM stg_purchase_orders o
    LEFT JOIN stg_purchase_order_lines l ON l.po_id = o.po_id
    LEFT JOIN stg_shipment_lines s ON s.po_line_id = l.po_line_id
    GROUP BY ALL
)
SELECT *,
    CASE WHEN status = 'closed' THEN (closure_date - order_date)::INTEGER END AS cycle_time_days
FROM closures
