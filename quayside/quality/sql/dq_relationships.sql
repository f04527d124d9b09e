WITH children (model_name, column_name, missing_value, parent_model) AS (
    SELECT 'dim_sku', 'primary_supplier_id', primary_supplier_id, 'dim_supplier'
        FROM dim_sku
    UNION ALL SELECT 'fct_purchase_order_lines', 'supplier_id', supplier_id, 'dim_supplier'
        FROM fct_purchase_order_lines
    UNION ALL SELECT 'fct_purchase_order_lines', 'sku_id', sku_id, 'dim_sku'
        FROM fct_purchase_order_lines
    UNION ALL SELECT 'fct_shipments', 'supplier_id', supplier_id, 'dim_supplier'
        FROM fct_shipments
    UNION ALL SELECT 'fct_quality_inspections', 'supplier_id', supplier_id, 'dim_supplier'
        FROM fct_quality_inspections
    UNION ALL SELECT 'fct_quality_inspections', 'sku_id', sku_id, 'dim_sku'
        FROM fct_quality_inspections
    UNION ALL SELECT 'fct_inventory_daily', 'sku_id', sku_id, 'dim_sku'
        FROM fct_inventory_daily
    UNION ALL SELECT 'kpi_supplier_monthly', 'supplier_id', supplier_id, 'dim_supplier'
        FROM kpi_supplier_monthly
),
parents (parent_model, missing_value) AS (
    SELECT 'dim_supplier', supplier_id FROM dim_supplier
    UNION ALL SELECT 'dim_sku', sku_id FROM dim_sku
)
SELECT *, count(*) AS row_count
FROM children
ANTI JOIN parents USING (parent_model, missing_value)
WHERE missing_value IS NOT NULL
GROUP BY ALL
