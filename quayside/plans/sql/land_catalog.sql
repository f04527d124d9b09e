SELECT 'raw_suppliers' AS table_name, * RENAME (supplier_id AS row_key)
FROM {raw_suppliers ON cells_after_json}
UNION ALL BY NAME
SELECT 'raw_skus' AS table_name, * RENAME (sku_id AS row_key)
FROM {raw_skus ON cells_after_json}
