WITH due AS (
    SELECT supplier_id, po_id,
        ordered_qty <= (
            SELECT coalesce(sum(s.received_qty), 0) FROM stg_shipment_lines s
            WHERE s.po_line_id = l.po_line_id AND s.received_date <= o.promised_date
        ) AS met
    FROM stg_purchase_order_lines l
    JOIN stg_purchase_orders o USING (po_id)
    WHERE ordered_qty > 0 AND supplier_id IS NOT NULL AND promised_date < DATE '2025-06-30'
)
SELECT supplier_id, count(*) AS due_lines, count(*) FILTER (met) AS met_lines,
    count(DISTINCT po_id) AS due_orders,
    due_orders - count(DISTINCT po_id) FILTER (NOT met) AS met_orders,
    round(met_orders * 1e4 / due_orders) / 1e4 AS otif_rate
FROM due
GROUP BY supplier_id
