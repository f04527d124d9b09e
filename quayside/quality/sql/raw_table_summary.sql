WITH summary (check_no, table_name, row_count, newest_landed_at) AS (
    SELECT 1, 'raw_suppliers', count(*), max(_landed_at)
        FROM raw_suppliers
    UNION ALL SELECT 2, 'raw_skus', count(*), max(_landed_at)
        FROM raw_skus
    UNION ALL SELECT 3, 'raw_purchase_orders', count(*), max(_landed_at)
        FROM raw_purchase_orders
    UNION ALL SELECT 4, 'raw_purchase_order_lines', count(*), max(_landed_at)
        FROM raw_purchase_order_lines
    UNION ALL SELECT 5, 'raw_shipments', count(*), max(_landed_at)
        FROM raw_shipments
    UNION ALL SELECT 6, 'raw_shipment_lines', count(*), max(_landed_at)
        FROM raw_shipment_lines
    UNION ALL SELECT 7, 'raw_quality_inspections', count(*), max(_landed_at)
        FROM raw_quality_inspections
    UNION ALL SELECT 8, 'raw_inventory_snapshots', count(*), max(_landed_at)
        FROM raw_inventory_snapshots
    UNION ALL SELECT 9, 'raw_material_flow_events', count(*), max(_landed_at)
        FROM raw_material_flow_events
)
SELECT *,
    (epoch_us(TIMESTAMPTZ '2025-06-30 12:00:00+00') - epoch_us(newest_landed_at)) / 3.6e9
        AS age_hours
FROM summary
