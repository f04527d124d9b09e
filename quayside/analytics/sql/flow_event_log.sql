WITH derived AS (
    SELECT * RENAME (shipment_line_id AS source_key) FROM inbound_flow_events
    UNION ALL BY NAME
    SELECT *, sku_id || '|' || reference_id AS source_key FROM outbound_flow_events
)
SELECT sha1(event_type || '|' || source_key) AS event_id, * FROM derived
