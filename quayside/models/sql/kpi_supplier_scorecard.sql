WITH unrounded AS (
    SELECT s.*,
        (SELECT avg(coalesce(is_on_time, false)::INTEGER)
            FROM fct_shipments f WHERE f.supplier_id = s.supplier_id) AS on_time,
        (SELECT avg(lead_time_days)
            FROM fct_shipments f WHERE f.supplier_id = s.supplier_id) AS lead_days,
        (SELECT sum(received_qty) / nullif(sum(ordered_qty), 0)
            FROM fct_purchase_order_lines f WHERE f.supplier_id = s.supplier_id) AS filled,
        (SELECT sum(defect_qty) * 1e6 / nullif(sum(inspected_qty), 0)
            FROM fct_quality_inspections f WHERE f.supplier_id = s.supplier_id) AS ppm
    FROM stg_suppliers s
),
scored AS (
    SELECT *,
        35 * coalesce(on_time, 0)
        + 25 * coalesce(filled, 0)
        + 20 * (1 - least(1, coalesce(ppm, 0) / 25000))
        + CASE WHEN promised_lead_time_days != 0
            THEN 20 * (1 - least(1, coalesce(lead_days, 0) / promised_lead_time_days))
            ELSE 0 END AS score
    FROM unrounded
)
SELECT supplier_id, supplier_name, tier, country, promised_lead_time_days, shipment_count, otd_rate,
    avg_lead_time_days, fill_rate, avg_po_cycle_time_days, defect_ppm,
    round(score::DECIMAL(30, 10), 1)::DOUBLE AS composite_score
FROM scored
LEFT JOIN supplier_otd_rate USING (supplier_id)
LEFT JOIN supplier_lead_time USING (supplier_id)
LEFT JOIN supplier_fill_rate USING (supplier_id)
LEFT JOIN supplier_po_cycle_time USING (supplier_id)
LEFT JOIN supplier_defect_ppm USING (supplier_id)
