SELECT s.*,
    (SELECT count(*) FROM stg_skus k WHERE k.primary_supplier_id = s.supplier_id) AS sku_count
FROM stg_suppliers s
