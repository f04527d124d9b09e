WITH served AS (
    SELECT l.po_line_id, l.po_id, o.supplier_id, l.sku_id, o.order_date, o.promised_date,
        min(s.received_date) AS received_date,
        l.ordered_qty,
        coalesce(sum(s.shipped_qty), 0)::BIGINT AS shipped_qty,
        coalesce(sum(s.received_qty), 0)::BIGINT AS received_qty,
        l.unit_price
    FROM stg_purchase_order_lines l
    JOIN stg_purchase_orders o ON o.po_id = l.po_id
    LEFT JOIN stg_shipment_lines s ON s.po_line_id = l.po_line_id
    GROUP BY ALL
)
SELECT *,
    ordered_qty * unit_price::DECIMAL(38, 2) AS line_value,
    CASE WHEN ordered_qty != 0 THEN least(1, received_qty / ordered_qty) ELSE 1 END
        AS line_fill_rate,
    (received_date - order_date)::INTEGER AS lead_time_days,
    received_date <= promised_date AS is_on_time
FROM served
