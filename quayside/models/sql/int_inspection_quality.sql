SELECT i.inspection_id, i.shipment_line_id, i.sku_id, k.primary_supplier_id AS supplier_id,
    i.inspection_date, i.inspected_qty, i.defect_qty, i.disposition
FROM stg_quality_inspections i
JOIN stg_skus k ON k.sku_id = i.sku_id
