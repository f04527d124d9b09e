SELECT
    event_id,
    event_type,
    sku_id,
    CASE WHEN regexp_full_match(qty, ' *[+-]?[0-9]+ *')
        THEN try_cast(qty AS INTEGER) END AS qty,
    CASE WHEN regexp_full_match(event_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        AND event_ts >= '0001' THEN try_cast(event_ts AS DATE) END AS event_ts,
    reference_type,
    reference_id
FROM raw_material_flow_events
