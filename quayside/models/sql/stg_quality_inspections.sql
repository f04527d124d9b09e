SELECT
    inspection_id,
    shipment_line_id,
    sku_id,
    CASE WHEN regexp_full_match(inspection_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        AND inspection_date >= '0001' THEN try_cast(inspection_date AS DATE) END AS inspection_date,
    CASE WHEN regexp_full_match(inspected_qty, ' *[+-]?[0-9]+ *')
        THEN try_cast(inspected_qty AS INTEGER) END AS inspected_qty,
    CASE WHEN regexp_full_match(defect_qty, ' *[+-]?[0-9]+ *')
        THEN try_cast(defect_qty AS INTEGER) END AS defect_qty,
    disposition
FROM raw_quality_inspections
