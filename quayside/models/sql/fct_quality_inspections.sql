-- Scaling before the one division keeps exact halves exact, here and in the other statements.
SELECT *,
    CASE WHEN inspected_qty > 0 THEN round(defect_qty * 1e7 / inspected_qty) / 10 END AS defect_ppm
FROM int_inspection_quality
