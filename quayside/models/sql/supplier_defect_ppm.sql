SELECT supplier_id, round(sum(defect_qty) * 1e7 / nullif(sum(inspected_qty), 0)) / 10 AS defect_ppm
FROM fct_quality_inspections
GROUP BY supplier_id
