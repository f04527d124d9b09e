WITH months AS (
    SELECT sum(daily_demand_qty)::BIGINT AS demand
    FROM stg_inventory_snapshots
    GROUP BY date_trunc('month', snapshot_date)
),
figures AS (
    SELECT
        (SELECT avg(coalesce(is_on_time, false)::INTEGER) FROM fct_shipments) AS otd_rate,
        (SELECT count(*) FROM stg_shipment_lines JOIN stg_purchase_order_lines USING (po_line_id)
            WHERE shipped_qty < ordered_qty) AS short_lines,
        (SELECT count(*) FROM stg_quality_inspections WHERE defect_qty > 0)
            AS defective_inspections,
        (SELECT count(*) FROM stg_inventory_snapshots WHERE in_stockout) AS stockout_days,
        (SELECT min(demand) FROM months) AS min_monthly_demand,
        (SELECT max(demand) FROM months) AS max_monthly_demand,
        (SELECT min(snapshot_date) FROM stg_inventory_snapshots) AS first_snapshot,
        (SELECT max(snapshot_date) FROM stg_inventory_snapshots) AS last_snapshot,
        (SELECT 4 - count(DISTINCT event_type) FROM stg_material_flow_events
            WHERE event_type IN ('received', 'putaway', 'picked', 'shipped'))::INTEGER
            AS missing_event_types
)
SELECT *,
    coalesce(otd_rate > 0.5 AND otd_rate < 0.99 AND short_lines > 0 AND defective_inspections > 0
        AND stockout_days > 0 AND min_monthly_demand != max_monthly_demand
        AND missing_event_types = 0, false) AS plausible
FROM figures
