-- Every staged row as the list of its values in text form.
WITH exported (table_name, texts) AS (
    SELECT 'raw_suppliers', [UNPACK(COLUMNS(*)::VARCHAR)] FROM stg_suppliers
    UNION ALL
    SELECT 'raw_skus', [UNPACK(COLUMNS(*)::VARCHAR)] FROM stg_skus
    UNION ALL
    SELECT 'raw_purchase_orders', [UNPACK(COLUMNS(*)::VARCHAR)] FROM stg_purchase_orders
    UNION ALL
    SELECT 'raw_purchase_order_lines', [UNPACK(COLUMNS(*)::VARCHAR)] FROM stg_purchase_order_lines
    UNION ALL
    SELECT 'raw_shipments', [UNPACK(COLUMNS(*)::VARCHAR)] FROM stg_shipments
    UNION ALL
    SELECT 'raw_shipment_lines', [UNPACK(COLUMNS(*)::VARCHAR)] FROM stg_shipment_lines
    UNION ALL
    SELECT 'raw_quality_inspections', [UNPACK(COLUMNS(*)::VARCHAR)] FROM stg_quality_inspections
    UNION ALL
    SELECT 'raw_inventory_snapshots', [UNPACK(COLUMNS(*)::VARCHAR)] FROM stg_inventory_snapshots
    UNION ALL
    SELECT 'raw_material_flow_events', [UNPACK(COLUMNS(*)::VARCHAR)] FROM stg_material_flow_events
)
SELECT * FROM exported
