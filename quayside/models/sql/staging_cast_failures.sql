WITH cells (table_name, row_key, column_name, expected_kind, raw_value, staged_as_null) AS (
    SELECT 'raw_suppliers', r.supplier_id, cell.*
    FROM raw_suppliers r
    JOIN stg_suppliers s USING (supplier_id), LATERAL (VALUES
        ('promised_lead_time_days', 'int', r.promised_lead_time_days,
            s.promised_lead_time_days IS NULL),
        ('onboarded_date', 'date', r.onboarded_date, s.onboarded_date IS NULL)) cell
    UNION ALL
    SELECT 'raw_skus', r.sku_id, cell.*
    FROM raw_skus r
    JOIN stg_skus s USING (sku_id), LATERAL (VALUES
        ('unit_cost', 'money', r.unit_cost, s.unit_cost IS NULL)) cell
    UNION ALL
    SELECT 'raw_purchase_orders', r.po_id, cell.*
    FROM raw_purchase_orders r
    JOIN stg_purchase_orders s USING (po_id), LATERAL (VALUES
        ('order_date', 'date', r.order_date, s.order_date IS NULL),
        ('promised_date', 'date', r.promised_date, s.promised_date IS NULL)) cell
    UNION ALL
    SELECT 'raw_purchase_order_lines', r.po_line_id, cell.*
    FROM raw_purchase_order_lines r
    JOIN stg_purchase_order_lines s USING (po_line_id), LATERAL (VALUES
        ('ordered_qty', 'int', r.ordered_qty, s.ordered_qty IS NULL),
        ('unit_price', 'money', r.unit_price, s.unit_price IS NULL)) cell
    UNION ALL
    SELECT 'raw_shipments', r.shipment_id, cell.*
    FROM raw_shipments r
    JOIN stg_shipments s USING (shipment_id), LATERAL (VALUES
        ('ship_date', 'date', r.ship_date, s.ship_date IS NULL),
        ('received_date', 'date', r.received_date, s.received_date IS NULL)) cell
    UNION ALL
    SELECT 'raw_shipment_lines', r.shipment_line_id, cell.*
    FROM raw_shipment_lines r
    JOIN stg_shipment_lines s USING (shipment_line_id), LATERAL (VALUES
        ('shipped_qty', 'int', r.shipped_qty, s.shipped_qty IS NULL),
        ('received_qty', 'int', r.received_qty, s.received_qty IS NULL),
        ('received_date', 'date', r.received_date, s.received_date IS NULL)) cell
    UNION ALL
    SELECT 'raw_quality_inspections', r.inspection_id, cell.*
    FROM raw_quality_inspections r
    JOIN stg_quality_inspections s USING (inspection_id), LATERAL (VALUES
        ('inspection_date', 'date', r.inspection_date, s.inspection_date IS NULL),
        ('inspected_qty', 'int', r.inspected_qty, s.inspected_qty IS NULL),
        ('defect_qty', 'int', r.defect_qty, s.defect_qty IS NULL)) cell
    UNION ALL
    SELECT 'raw_inventory_snapshots', r.sku_id || '|' || r.snapshot_date, cell.*
    FROM raw_inventory_snapshots r
    JOIN typed_snapshots s ON s.row_key = r.sku_id || '|' || r.snapshot_date
        AND s.sku_id = r.sku_id, LATERAL (VALUES
        ('snapshot_date', 'date', r.snapshot_date, s.snapshot_date IS NULL),
        ('on_hand_qty', 'int', r.on_hand_qty, s.on_hand_qty IS NULL),
        ('daily_demand_qty', 'int', r.daily_demand_qty, s.daily_demand_qty IS NULL),
        ('in_stockout', 'flag', r.in_stockout, s.in_stockout IS NULL)) cell
    UNION ALL
    SELECT 'raw_material_flow_events', r.event_id, cell.*
    FROM raw_material_flow_events r
    JOIN stg_material_flow_events s USING (event_id), LATERAL (VALUES
        ('qty', 'int', r.qty, s.qty IS NULL),
        ('event_ts', 'date', r.event_ts, s.event_ts IS NULL)) cell
)
SELECT * EXCLUDE (staged_as_null) FROM cells WHERE raw_value IS NOT NULL AND staged_as_null
