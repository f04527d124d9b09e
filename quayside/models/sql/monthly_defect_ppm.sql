SELECT supplier_id, date_trunc('month', inspection_date)::DATE AS month,
    round(sum(defect_qty) * 1e7 / nullif(sum(inspected_qty), 0)) / 10 AS defect_ppm
FROM fct_quality_inspections
GROUP BY ALL
