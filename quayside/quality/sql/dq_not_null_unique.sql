WITH key_columns (model_name, column_name, cells) AS (
    SELECT 'stg_suppliers', 'supplier_id', list(supplier_id)
        FROM stg_suppliers
    UNION ALL SELECT 'stg_skus', 'sku_id', list(sku_id)
        FROM stg_skus
    UNION ALL SELECT 'stg_purchase_orders', 'po_id', list(po_id)
        FROM stg_purchase_orders
    UNION ALL SELECT 'stg_purchase_order_lines', 'po_line_id', list(po_line_id)
        FROM stg_purchase_order_lines
    UNION ALL SELECT 'stg_shipments', 'shipment_id', list(shipment_id)
        FROM stg_shipments
    UNION ALL SELECT 'stg_shipment_lines', 'shipment_line_id', list(shipment_line_id)
        FROM stg_shipment_lines
    UNION ALL SELECT 'stg_quality_inspections', 'inspection_id', list(inspection_id)
        FROM stg_quality_inspections
    UNION ALL SELECT 'stg_material_flow_events', 'event_id', list(event_id)
        FROM stg_material_flow_events
    UNION ALL SELECT 'dim_supplier', 'supplier_id', list(supplier_id)
        FROM dim_supplier
    UNION ALL SELECT 'dim_sku', 'sku_id', list(sku_id)
        FROM dim_sku
    UNION ALL SELECT 'fct_purchase_order_lines', 'po_line_id', list(po_line_id)
        FROM fct_purchase_order_lines
    UNION ALL SELECT 'fct_shipments', 'shipment_id', list(shipment_id)
        FROM fct_shipments
    UNION ALL SELECT 'fct_quality_inspections', 'inspection_id', list(inspection_id)
        FROM fct_quality_inspections
    UNION ALL SELECT 'fct_inventory_daily', 'inventory_day_key', list(inventory_day_key)
        FROM fct_inventory_daily
    UNION ALL SELECT 'kpi_supplier_scorecard', 'supplier_id', list(supplier_id)
        FROM kpi_supplier_scorecard
    UNION ALL SELECT 'kpi_supplier_monthly', 'supplier_month_key', list(supplier_month_key)
        FROM kpi_supplier_monthly
    UNION ALL SELECT 'kpi_sku_inventory', 'sku_id', list(sku_id)
        FROM kpi_sku_inventory
),
required_columns AS (
    SELECT * FROM key_columns
    UNION ALL SELECT 'fct_purchase_order_lines', 'supplier_id', list(supplier_id)
        FROM fct_purchase_order_lines
    UNION ALL SELECT 'fct_purchase_order_lines', 'sku_id', list(sku_id)
        FROM fct_purchase_order_lines
    UNION ALL SELECT 'fct_shipments', 'supplier_id', list(supplier_id)
        FROM fct_shipments
    UNION ALL SELECT 'fct_quality_inspections', 'supplier_id', list(supplier_id)
        FROM fct_quality_inspections
    UNION ALL SELECT 'fct_inventory_daily', 'sku_id', list(sku_id)
        FROM fct_inventory_daily
),
tests AS (
    SELECT model_name, column_name, 'not_null' AS test_name,
        coalesce(len(cells) - list_count(cells), 0) AS failures
    FROM required_columns
    UNION ALL
    SELECT model_name, column_name, 'unique',
        coalesce(len([n FOR n IN map_values(list_histogram(cells)) IF n > 1]), 0)
    FROM key_columns
)
SELECT *, failures = 0 AS passed FROM tests
