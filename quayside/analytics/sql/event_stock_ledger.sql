SELECT event_id, sku_id, event_ts,
    CASE event_type WHEN 'received' THEN qty::BIGINT ELSE -(qty::BIGINT) END AS signed_qty,
    row_number() OVER entries AS entry_no,
    (sum(signed_qty) OVER entries)::BIGINT AS net_qty
FROM stg_material_flow_events
WHERE event_type IN ('received', 'shipped')
    AND sku_id IS NOT NULL AND qty IS NOT NULL AND event_ts IS NOT NULL
WINDOW entries AS (PARTITION BY sku_id ORDER BY event_ts, event_id)
