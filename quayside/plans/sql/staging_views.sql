WITH profiles (view_name, column_name, row_count, filled, min_value, max_value) AS (
    SELECT 'stg_suppliers', 'promised_lead_time_days', count(*), count(promised_lead_time_days),
        min(promised_lead_time_days)::VARCHAR, max(promised_lead_time_days)::VARCHAR
    FROM stg_suppliers
    UNION ALL
    SELECT 'stg_suppliers', 'onboarded_date', count(*), count(onboarded_date),
        min(onboarded_date)::VARCHAR, max(onboarded_date)::VARCHAR
    FROM stg_suppliers
    UNION ALL
    SELECT 'stg_skus', 'unit_cost', count(*), count(unit_cost),
        min(unit_cost)::VARCHAR, max(unit_cost)::VARCHAR
    FROM stg_skus
    UNION ALL
    SELECT 'stg_purchase_orders', 'order_date', count(*), count(order_date),
        min(order_date)::VARCHAR, max(order_date)::VARCHAR
    FROM stg_purchase_orders
    UNION ALL
    SELECT 'stg_purchase_orders', 'promised_date', count(*), count(promised_date),
        min(promised_date)::VARCHAR, max(promised_date)::VARCHAR
    FROM stg_purchase_orders
    UNION ALL
    SELECT 'stg_purchase_order_lines', 'ordered_qty', count(*), count(ordered_qty),
        min(ordered_qty)::VARCHAR, max(ordered_qty)::VARCHAR
    FROM stg_purchase_order_lines
    UNION ALL
    SELECT 'stg_purchase_order_lines', 'unit_price', count(*), count(unit_price),
        min(unit_price)::VARCHAR, max(unit_price)::VARCHAR
    FROM stg_purchase_order_lines
    UNION ALL
    SELECT 'stg_shipments', 'ship_date', count(*), count(ship_date),
        min(ship_date)::VARCHAR, max(ship_date)::VARCHAR
    FROM stg_shipments
    UNION ALL
    SELECT 'stg_shipments', 'received_date', count(*), count(received_date),
        min(received_date)::VARCHAR, max(received_date)::VARCHAR
    FROM stg_shipments
    UNION ALL
    SELECT 'stg_shipment_lines', 'shipped_qty', count(*), count(shipped_qty),
        min(shipped_qty)::VARCHAR, max(shipped_qty)::VARCHAR
    FROM stg_shipment_lines
    UNION ALL
    SELECT 'stg_shipment_lines', 'received_qty', count(*), count(received_qty),
        min(received_qty)::VARCHAR, max(received_qty)::VARCHAR
    FROM stg_shipment_lines
    UNION ALL
    SELECT 'stg_shipment_lines', 'received_date', count(*), count(received_date),
        min(received_date)::VARCHAR, max(received_date)::VARCHAR
    FROM stg_shipment_lines
    UNION ALL
    SELECT 'stg_quality_inspections', 'inspection_date', count(*), count(inspection_date),
        min(inspection_date)::VARCHAR, max(inspection_date)::VARCHAR
    FROM stg_quality_inspections
    UNION ALL
    SELECT 'stg_quality_inspections', 'inspected_qty', count(*), count(inspected_qty),
        min(inspected_qty)::VARCHAR, max(inspected_qty)::VARCHAR
    FROM stg_quality_inspections
    UNION ALL
    SELECT 'stg_quality_inspections', 'defect_qty', count(*), count(defect_qty),
        min(defect_qty)::VARCHAR, max(defect_qty)::VARCHAR
    FROM stg_quality_inspections
    UNION ALL
    SELECT 'stg_inventory_snapshots', 'snapshot_date', count(*), count(snapshot_date),
        min(snapshot_date)::VARCHAR, max(snapshot_date)::VARCHAR
    FROM stg_inventory_snapshots
    UNION ALL
    SELECT 'stg_inventory_snapshots', 'on_hand_qty', count(*), count(on_hand_qty),
        min(on_hand_qty)::VARCHAR, max(on_hand_qty)::VARCHAR
    FROM stg_inventory_snapshots
    UNION ALL
    SELECT 'stg_inventory_snapshots', 'daily_demand_qty', count(*), count(daily_demand_qty),
        min(daily_demand_qty)::VARCHAR, max(daily_demand_qty)::VARCHAR
    FROM stg_inventory_snapshots
    UNION ALL
    SELECT 'stg_inventory_snapshots', 'in_stockout', count(*), count(in_stockout),
        min(in_stockout)::VARCHAR, max(in_stockout)::VARCHAR
    FROM stg_inventory_snapshots
    UNION ALL
    SELECT 'stg_material_flow_events', 'qty', count(*), count(qty),
        min(qty)::VARCHAR, max(qty)::VARCHAR
    FROM stg_material_flow_events
    UNION ALL
    SELECT 'stg_material_flow_events', 'event_ts', count(*), count(event_ts),
        min(event_ts)::VARCHAR, max(event_ts)::VARCHAR
    FROM stg_material_flow_events
)
SELECT * EXCLUDE (filled), row_count - filled AS null_count FROM profiles
