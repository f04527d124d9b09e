SELECT
    shipment_id,
    po_id,
    carrier,
    CASE WHEN regexp_full_match(ship_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        AND ship_date >= '0001' THEN try_cast(ship_date AS DATE) END AS ship_date,
    CASE WHEN regexp_full_match(received_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        AND received_date >= '0001' THEN try_cast(received_date AS DATE) END AS received_date
FROM raw_shipments
