SELECT shipment_line_id, unnest(['received', 'putaway']) AS event_type, sku_id,
    received_qty::BIGINT AS qty,
    unnest([received_date, least(received_date + 1, DATE '2025-06-29')]) AS event_ts,
    'shipment' AS reference_type, shipment_id AS reference_id
FROM stg_shipment_lines
JOIN horizon_days ON day = received_date
