SELECT 'received_over_shipped' AS rule_name, shipment_line_id AS row_id,
    received_qty AS quantity, shipped_qty AS bound
FROM stg_shipment_lines WHERE received_qty > shipped_qty
UNION ALL
SELECT 'shipped_over_ordered', shipment_line_id, shipped_qty, ordered_qty
FROM stg_shipment_lines JOIN stg_purchase_order_lines USING (po_line_id)
WHERE shipped_qty > ordered_qty
UNION ALL
SELECT 'negative_defects', inspection_id, defect_qty, 0
FROM stg_quality_inspections WHERE defect_qty < 0
UNION ALL
SELECT 'defects_over_inspected', inspection_id, defect_qty, inspected_qty
FROM stg_quality_inspections WHERE defect_qty > inspected_qty
