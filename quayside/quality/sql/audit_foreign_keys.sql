WITH children (child_table, column_name, parent_table, cells) AS (
    SELECT 'raw_skus', 'primary_supplier_id', 'raw_suppliers',
        list(primary_supplier_id) FROM raw_skus
    UNION ALL SELECT 'raw_purchase_orders', 'supplier_id', 'raw_suppliers',
        list(supplier_id) FROM raw_purchase_orders
    UNION ALL SELECT 'raw_purchase_order_lines', 'po_id', 'raw_purchase_orders',
        list(po_id) FROM raw_purchase_order_lines
    UNION ALL SELECT 'raw_purchase_order_lines', 'sku_id', 'raw_skus',
        list(sku_id) FROM raw_purchase_order_lines
    UNION ALL SELECT 'raw_shipments', 'po_id', 'raw_purchase_orders',
        list(po_id) FROM raw_shipments
    UNION ALL SELECT 'raw_shipment_lines', 'shipment_id', 'raw_shipments',
        list(shipment_id) FROM raw_shipment_lines
    UNION ALL SELECT 'raw_shipment_lines', 'po_line_id', 'raw_purchase_order_lines',
        list(po_line_id) FROM raw_shipment_lines
    UNION ALL SELECT 'raw_shipment_lines', 'sku_id', 'raw_skus',
        list(sku_id) FROM raw_shipment_lines
    UNION ALL SELECT 'raw_quality_inspections', 'shipment_line_id', 'raw_shipment_lines',
        list(shipment_line_id) FROM raw_quality_inspections
    UNION ALL SELECT 'raw_quality_inspections', 'sku_id', 'raw_skus',
        list(sku_id) FROM raw_quality_inspections
    UNION ALL SELECT 'raw_inventory_snapshots', 'sku_id', 'raw_skus',
        list(sku_id) FROM raw_inventory_snapshots
    UNION ALL SELECT 'raw_material_flow_events', 'sku_id', 'raw_skus',
        list(sku_id) FROM raw_material_flow_events
),
parents (parent, id) AS (
    SELECT 'raw_suppliers', supplier_id FROM raw_suppliers
    UNION ALL SELECT 'raw_purchase_orders', po_id FROM raw_purchase_orders
    UNION ALL SELECT 'raw_skus', sku_id FROM raw_skus
    UNION ALL SELECT 'raw_shipments', shipment_id FROM raw_shipments
    UNION ALL SELECT 'raw_purchase_order_lines', po_line_id FROM raw_purchase_order_lines
    UNION ALL SELECT 'raw_shipment_lines', shipment_line_id FROM raw_shipment_lines
),
orphans AS (
    SELECT child_table, column_name, count(*) AS orphan_rows, count(*) - count(value) AS null_rows,
        count(DISTINCT value) AS missing_values
    FROM (SELECT * EXCLUDE (cells), unnest(cells) AS value FROM children)
    ANTI JOIN parents ON parent = parent_table AND id = value
    GROUP BY ALL
)
SELECT child_table, column_name, parent_table, coalesce(len(cells), 0) AS child_rows,
    coalesce(o.orphan_rows, 0) AS orphan_rows, coalesce(o.null_rows, 0) AS null_rows,
    coalesce(o.missing_values, 0) AS missing_values, o.orphan_rows IS NULL AS passed
FROM children
LEFT JOIN orphans o USING (child_table, column_name)
