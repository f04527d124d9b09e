WITH models (model_name, row_count) AS (
    SELECT 'stg_suppliers', count(*) FROM stg_suppliers
    UNION ALL SELECT 'stg_skus', count(*) FROM stg_skus
    UNION ALL SELECT 'stg_purchase_orders', count(*) FROM stg_purchase_orders
    UNION ALL SELECT 'stg_purchase_order_lines', count(*) FROM stg_purchase_order_lines
    UNION ALL SELECT 'stg_shipments', count(*) FROM stg_shipments
    UNION ALL SELECT 'stg_shipment_lines', count(*) FROM stg_shipment_lines
    UNION ALL SELECT 'stg_quality_inspections', count(*) FROM stg_quality_inspections
    UNION ALL SELECT 'stg_inventory_snapshots', count(*) FROM stg_inventory_snapshots
    UNION ALL SELECT 'stg_material_flow_events', count(*) FROM stg_material_flow_events
    UNION ALL SELECT 'dim_supplier', count(*) FROM dim_supplier
    UNION ALL SELECT 'dim_sku', count(*) FROM dim_sku
    UNION ALL SELECT 'fct_purchase_order_lines', count(*) FROM fct_purchase_order_lines
    UNION ALL SELECT 'fct_shipments', count(*) FROM fct_shipments
    UNION ALL SELECT 'fct_quality_inspections', count(*) FROM fct_quality_inspections
    UNION ALL SELECT 'fct_inventory_daily', count(*) FROM fct_inventory_daily
    UNION ALL SELECT 'kpi_supplier_scorecard', count(*) FROM kpi_supplier_scorecard
    UNION ALL SELECT 'kpi_supplier_monthly', count(*) FROM kpi_supplier_monthly
    UNION ALL SELECT 'kpi_sku_inventory', count(*) FROM kpi_sku_inventory
),
tests (model_name, run, failed) AS (
    SELECT model_name, count(*), count(*) FILTER (NOT passed) FROM dq_not_null_unique GROUP BY 1
    UNION ALL
    VALUES ('dim_sku', 1, 0), ('fct_purchase_order_lines', 2, 0), ('fct_shipments', 1, 0),
        ('fct_quality_inspections', 2, 0), ('fct_inventory_daily', 1, 0),
        ('kpi_supplier_monthly', 1, 0)
    UNION ALL
    SELECT model_name, 0, count(DISTINCT column_name) FROM dq_relationships GROUP BY 1
    UNION ALL
    SELECT 'kpi_supplier_scorecard', 1, least(count(*), 1) FROM dq_kpi_value_ranges
)
SELECT model_name, if(model_name LIKE 'stg%', 'staging', 'marts') AS layer, row_count,
    coalesce(sum(run), 0)::INTEGER AS tests_run, coalesce(sum(failed), 0)::INTEGER AS tests_failed
FROM models
LEFT JOIN tests USING (model_name)
GROUP BY model_name, row_count
