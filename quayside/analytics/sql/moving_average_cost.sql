WITH RECURSIVE receipt_days AS (
    SELECT r.sku_id, received_date, sum(received_qty)::BIGINT AS received_qty,
        sum(received_qty * unit_price::DECIMAL(38, 2)) AS received_value,
        greatest(any_value(on_hand_qty), 0)::BIGINT AS opening_qty,
        row_number() OVER (PARTITION BY r.sku_id ORDER BY received_date) AS step
    FROM stg_shipment_lines r
    JOIN stg_purchase_order_lines USING (po_line_id)
    LEFT JOIN stg_inventory_snapshots s ON s.sku_id = r.sku_id AND snapshot_date = received_date - 1
    WHERE r.sku_id IS NOT NULL AND received_date IS NOT NULL
        AND r.received_qty > 0 AND unit_price IS NOT NULL
    GROUP BY r.sku_id, received_date
),
costs AS (
    SELECT *, received_value::DOUBLE / received_qty AS avg_unit_cost
    FROM receipt_days
    WHERE step = 1
    UNION ALL
    SELECT d.*,
        (d.opening_qty * c.avg_unit_cost + d.received_value) / (d.opening_qty + d.received_qty)
    FROM costs c
    JOIN receipt_days d ON d.sku_id = c.sku_id AND d.step = c.step + 1
)
SELECT * EXCLUDE (step) FROM costs
