SELECT k.sku_id, k.description, k.category, k.primary_supplier_id,
    s.supplier_name AS primary_supplier_name, k.unit_cost, k.unit_of_measure, k.abc_class
FROM stg_skus k
LEFT JOIN stg_suppliers s ON s.supplier_id = k.primary_supplier_id
