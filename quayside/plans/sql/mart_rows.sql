-- Every row of every mart as one text.
SELECT 'dim_supplier' AS mart_name, to_json(m)::VARCHAR AS content FROM dim_supplier m
UNION ALL SELECT 'dim_sku', to_json(m) FROM dim_sku m
UNION ALL SELECT 'fct_purchase_order_lines', to_json(m) FROM fct_purchase_order_lines m
UNION ALL SELECT 'fct_shipments', to_json(m) FROM fct_shipments m
UNION ALL SELECT 'fct_quality_inspections', to_json(m) FROM fct_quality_inspections m
UNION ALL SELECT 'fct_inventory_daily', to_json(m) FROM fct_inventory_daily m
UNION ALL SELECT 'kpi_supplier_scorecard', to_json(m) FROM kpi_supplier_scorecard m
UNION ALL SELECT 'kpi_supplier_monthly', to_json(m) FROM kpi_supplier_monthly m
UNION ALL SELECT 'kpi_sku_inventory', to_json(m) FROM kpi_sku_inventory m
