SELECT
    shipment_line_id,
    shipment_id,
    po_line_id,
    sku_id,
    CASE WHEN regexp_full_match(shipped_qty, ' *[+-]?[0-9]+ *')
        THEN try_cast(shipped_qty AS INTEGER) END AS shipped_qty,
    CASE WHEN regexp_full_match(received_qty, ' *[+-]?[0-9]+ *')
        THEN try_cast(received_qty AS INTEGER) END AS received_qty,
    CASE WHEN regexp_full_match(received_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        AND received_date >= '0001' THEN try_cast(received_date AS DATE) END AS received_date
FROM raw_shipment_lines
