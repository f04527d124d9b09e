WITH counts (check_no, table_name, column_name, row_count, filled) AS (
    SELECT 1, 'raw_suppliers', 'supplier_id', count(*), count(supplier_id)
        FROM raw_suppliers
    UNION ALL SELECT 2, 'raw_skus', 'sku_id', count(*), count(sku_id)
        FROM raw_skus
    UNION ALL SELECT 3, 'raw_skus', 'primary_supplier_id', count(*), count(primary_supplier_id)
        FROM raw_skus
    UNION ALL SELECT 4, 'raw_purchase_orders', 'supplier_id', count(*), count(supplier_id)
        FROM raw_purchase_orders
    UNION ALL SELECT 5, 'raw_purchase_orders', 'order_date', count(*), count(order_date)
        FROM raw_purchase_orders
    UNION ALL SELECT 6, 'raw_purchase_orders', 'promised_date', count(*), count(promised_date)
        FROM raw_purchase_orders
    UNION ALL SELECT 7, 'raw_purchase_order_lines', 'po_id', count(*), count(po_id)
        FROM raw_purchase_order_lines
    UNION ALL SELECT 8, 'raw_purchase_order_lines', 'sku_id', count(*), count(sku_id)
        FROM raw_purchase_order_lines
    UNION ALL SELECT 9, 'raw_shipments', 'po_id', count(*), count(po_id)
        FROM raw_shipments
    UNION ALL SELECT 10, 'raw_shipments', 'received_date', count(*), count(received_date)
        FROM raw_shipments
    UNION ALL SELECT 11, 'raw_shipment_lines', 'received_qty', count(*), count(received_qty)
        FROM raw_shipment_lines
    UNION ALL SELECT 12, 'raw_inventory_snapshots', 'on_hand_qty', count(*), count(on_hand_qty)
        FROM raw_inventory_snapshots
)
SELECT * EXCLUDE (filled), row_count - filled AS null_count,
    null_count / nullif(row_count, 0) AS null_rate,
    row_count > 0 AND null_count = 0 AS passed
FROM counts
