WITH cells (model_name, column_name, id, value) AS (
    SELECT 'fct_purchase_order_lines', 'supplier_id', po_line_id, supplier_id
    FROM fct_purchase_order_lines
    UNION ALL
    SELECT 'fct_purchase_order_lines', 'sku_id', po_line_id, sku_id FROM fct_purchase_order_lines
    UNION ALL
    SELECT 'fct_shipments', 'supplier_id', shipment_id, supplier_id FROM fct_shipments
    UNION ALL
    SELECT 'fct_quality_inspections', 'supplier_id', inspection_id, supplier_id
    FROM fct_quality_inspections
    UNION ALL
    SELECT 'fct_inventory_daily', 'sku_id', inventory_day_key, sku_id FROM fct_inventory_daily
)
SELECT * EXCLUDE (value) FROM cells WHERE value IS NULL
