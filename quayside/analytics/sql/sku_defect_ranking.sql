WITH skus AS (
    SELECT sku_id, category, count(*) AS inspection_count,
        count(*) FILTER (disposition = 'reject') AS rejected_count,
        coalesce(sum(inspected_qty), 0)::BIGINT AS inspected_qty,
        coalesce(sum(defect_qty), 0)::BIGINT AS defect_qty
    FROM stg_quality_inspections
    JOIN stg_skus USING (sku_id)
    GROUP BY ALL
)
SELECT *, round(defect_qty * 1e7 / inspected_qty) / 10 AS defect_ppm,
    rank() OVER (PARTITION BY category ORDER BY defect_ppm DESC) AS category_rank
FROM skus
WHERE inspected_qty > 0
