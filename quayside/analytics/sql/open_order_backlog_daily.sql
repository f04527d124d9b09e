WITH line_days AS (
    SELECT l.po_line_id, supplier_id, promised_date, day,
        any_value(ordered_qty) - coalesce(sum(s.received_qty), 0) AS outstanding
    FROM stg_purchase_order_lines l
    JOIN stg_purchase_orders USING (po_id)
    JOIN horizon_days ON day >= order_date
    LEFT JOIN stg_shipment_lines s
        ON s.po_line_id = l.po_line_id AND s.received_date <= day AND s.received_qty > 0
    WHERE ordered_qty > 0 AND supplier_id IS NOT NULL
    GROUP BY ALL
)
SELECT supplier_id, day AS backlog_date, count(*) AS open_lines,
    sum(outstanding)::BIGINT AS open_qty,
    coalesce(sum(outstanding) FILTER (promised_date < day), 0)::BIGINT AS overdue_qty
FROM line_days
WHERE outstanding > 0
GROUP BY supplier_id, day
