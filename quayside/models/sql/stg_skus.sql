SELECT
    sku_id,
    description,
    category,
    primary_supplier_id,
    CASE WHEN regexp_full_match(unit_cost, ' *[+-]?[0-9]+([.][0-9]+)? *')
        THEN try_cast(unit_cost AS DECIMAL(12, 2)) END AS unit_cost,
    unit_of_measure,
    abc_class
FROM raw_skus
