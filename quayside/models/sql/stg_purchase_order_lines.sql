SELECT
    po_line_id,
    po_id,
    sku_id,
    CASE WHEN regexp_full_match(ordered_qty, ' *[+-]?[0-9]+ *')
        THEN try_cast(ordered_qty AS INTEGER) END AS ordered_qty,
    CASE WHEN regexp_full_match(unit_price, ' *[+-]?[0-9]+([.][0-9]+)? *')
        THEN try_cast(unit_price AS DECIMAL(12, 2)) END AS unit_price
FROM raw_purchase_order_lines
