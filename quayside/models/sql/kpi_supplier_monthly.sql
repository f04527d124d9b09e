WITH active AS (
    SELECT supplier_id, month FROM monthly_delivery
    UNION SELECT supplier_id, month FROM monthly_fill_rate
    UNION SELECT supplier_id, month FROM monthly_defect_ppm
)
SELECT supplier_id || '|' || month AS supplier_month_key, *
FROM active
LEFT JOIN monthly_delivery USING (supplier_id, month)
LEFT JOIN monthly_fill_rate USING (supplier_id, month)
LEFT JOIN monthly_defect_ppm USING (supplier_id, month)
