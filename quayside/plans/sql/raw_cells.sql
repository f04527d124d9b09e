-- Every cell of the raw tables, as a write that precedes all feeds.
WITH cells (table_name, row_key, _landed_at, column_name, value) AS (
    SELECT 'raw_suppliers', *
    FROM (SELECT [supplier_id] AS row_key, * FROM raw_suppliers)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (row_key, _landed_at))))
    UNION ALL
    SELECT 'raw_skus', *
    FROM (SELECT [sku_id] AS row_key, * FROM raw_skus)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (row_key, _landed_at))))
    UNION ALL
    SELECT 'raw_purchase_orders', *
    FROM (SELECT [po_id] AS row_key, * FROM raw_purchase_orders)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (row_key, _landed_at))))
    UNION ALL
    SELECT 'raw_purchase_order_lines', *
    FROM (SELECT [po_line_id] AS row_key, * FROM raw_purchase_order_lines)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (row_key, _landed_at))))
    UNION ALL
    SELECT 'raw_shipments', *
    FROM (SELECT [shipment_id] AS row_key, * FROM raw_shipments)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (row_key, _landed_at))))
    UNION ALL
    SELECT 'raw_shipment_lines', *
    FROM (SELECT [shipment_line_id] AS row_key, * FROM raw_shipment_lines)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (row_key, _landed_at))))
    UNION ALL
    SELECT 'raw_quality_inspections', *
    FROM (SELECT [inspection_id] AS row_key, * FROM raw_quality_inspections)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (row_key, _landed_at))))
    UNION ALL
    SELECT 'raw_inventory_snapshots', *
    FROM (SELECT [sku_id, snapshot_date] AS row_key, * FROM raw_inventory_snapshots)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (row_key, _landed_at))))
    UNION ALL
    SELECT 'raw_material_flow_events', *
    FROM (SELECT [event_id] AS row_key, * FROM raw_material_flow_events)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (row_key, _landed_at))))
)
SELECT *, 0 AS feed_no FROM cells
