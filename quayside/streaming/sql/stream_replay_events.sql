SELECT e.* EXCLUDE (_landed_at), max(load_id) AS last_delivery_id
FROM {raw_material_flow_events ON streamed_cells} e
JOIN streamed_cells ON row_key[1] = event_id
GROUP BY ALL
