SELECT inspection_id,
    CASE WHEN inspected_qty::BIGINT * defect_qty = 0 THEN 'accept'
        WHEN defect_qty / nullif(inspected_qty, 0) < 0.05 THEN 'rework'
        WHEN defect_qty / nullif(inspected_qty, 0) >= 0.05 THEN 'reject' END AS derived_disposition,
    disposition AS source_disposition,
    CASE WHEN derived_disposition IS NOT NULL
        THEN derived_disposition IS DISTINCT FROM disposition END AS differs
FROM stg_quality_inspections
