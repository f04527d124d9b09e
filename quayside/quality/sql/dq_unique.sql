WITH tested (model_name, column_name, repeated_value, row_key) AS (
    SELECT 'stg_suppliers', 'supplier_id', supplier_id, supplier_id
        FROM stg_suppliers
    UNION ALL SELECT 'stg_skus', 'sku_id', sku_id, sku_id
        FROM stg_skus
    UNION ALL SELECT 'stg_purchase_orders', 'po_id', po_id, po_id
        FROM stg_purchase_orders
    UNION ALL SELECT 'stg_purchase_order_lines', 'po_line_id', po_line_id, po_line_id
        FROM stg_purchase_order_lines
    UNION ALL SELECT 'stg_shipments', 'shipment_id', shipment_id, shipment_id
        FROM stg_shipments
    UNION ALL SELECT 'stg_shipment_lines', 'shipment_line_id', shipment_line_id, shipment_line_id
        FROM stg_shipment_lines
    UNION ALL SELECT 'stg_quality_inspections', 'inspection_id', inspection_id, inspection_id
        FROM stg_quality_inspections
    UNION ALL SELECT 'stg_material_flow_events', 'event_id', event_id, event_id
        FROM stg_material_flow_events
    UNION ALL SELECT 'dim_supplier', 'supplier_id', supplier_id, supplier_id
        FROM dim_supplier
    UNION ALL SELECT 'dim_sku', 'sku_id', sku_id, sku_id
        FROM dim_sku
    UNION ALL SELECT 'fct_purchase_order_lines', 'po_line_id', po_line_id, po_line_id
        FROM fct_purchase_order_lines
    UNION ALL SELECT 'fct_shipments', 'shipment_id', shipment_id, shipment_id
        FROM fct_shipments
    UNION ALL SELECT 'fct_quality_inspections', 'inspection_id', inspection_id, inspection_id
        FROM fct_quality_inspections
    UNION ALL SELECT 'fct_inventory_daily', 'inventory_day_key', inventory_day_key, inventory_day_key
        FROM fct_inventory_daily
    UNION ALL SELECT 'kpi_supplier_scorecard', 'supplier_id', supplier_id, supplier_id
        FROM kpi_supplier_scorecard
    UNION ALL SELECT 'kpi_supplier_monthly', 'supplier_month_key', supplier_month_key, supplier_month_key
        FROM kpi_supplier_monthly
    UNION ALL SELECT 'kpi_sku_inventory', 'sku_id', sku_id, sku_id
        FROM kpi_sku_inventory
    UNION ALL SELECT 'stg_quality_inspections', 'shipment_line_id', shipment_line_id, inspection_id
        FROM stg_quality_inspections
    UNION ALL SELECT 'stg_purchase_order_lines', 'po_id|sku_id', po_id || '|' || sku_id, po_line_id
        FROM stg_purchase_order_lines
    UNION ALL SELECT 'stg_material_flow_events',
        'event_type|sku_id|qty|event_ts|reference_type|reference_id',
        event_type || '|' || sku_id || '|' || qty || '|' || event_ts || '|' || reference_type
            || '|' || reference_id,
        event_id
        FROM stg_material_flow_events
)
SELECT model_name, column_name, repeated_value, count(*) AS row_count,
    min(row_key) AS first_row_key, max(row_key) AS last_row_key
FROM tested
WHERE repeated_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
