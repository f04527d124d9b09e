WITH days AS (
    SELECT supplier_id, inspection_date, count(*) AS inspection_count
    FROM fct_quality_inspections
    GROUP BY ALL
)
SELECT d.*,
    coalesce(sum(inspected_qty), 0)::BIGINT AS inspected_28d,
    coalesce(sum(defect_qty), 0)::BIGINT AS defects_28d,
    round(defects_28d * 1e7 / nullif(inspected_28d, 0)) / 10 AS defect_ppm_28d
FROM days d
JOIN fct_quality_inspections i
    ON i.supplier_id = d.supplier_id AND d.inspection_date - i.inspection_date BETWEEN 0 AND 27
GROUP BY 1, 2, 3
