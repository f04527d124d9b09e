WITH results AS (
    SELECT shipment_line_id, count(*) AS inspection_count, sum(inspected_qty) AS inspected_qty,
        sum(defect_qty) AS defect_qty,
        last(disposition ORDER BY inspection_date NULLS FIRST, inspection_id) AS last_disposition
    FROM stg_quality_inspections
    GROUP BY shipment_line_id
)
SELECT shipment_line_id, shipment_id, sku_id, lot.received_date, received_qty, carrier, po_id,
    supplier_id, primary_supplier_id, supplier_id != primary_supplier_id AS second_source,
    coalesce(inspection_count, 0) AS inspection_count,
    coalesce(inspected_qty, 0)::BIGINT AS inspected_qty,
    coalesce(defect_qty, 0)::BIGINT AS defect_qty, last_disposition
FROM stg_shipment_lines lot
LEFT JOIN stg_shipments USING (shipment_id)
LEFT JOIN stg_purchase_orders USING (po_id)
LEFT JOIN stg_skus USING (sku_id)
LEFT JOIN results USING (shipment_line_id)
