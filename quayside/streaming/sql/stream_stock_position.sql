SELECT s.*,
    coalesce(sum(qty) FILTER (event_type = 'received'), 0)::BIGINT AS received_qty,
    coalesce(sum(qty) FILTER (event_type = 'shipped'), 0)::BIGINT AS shipped_qty,
    on_hand_qty + received_qty - shipped_qty AS position_qty,
    position_qty <= 0 AS out_of_stock
FROM latest_stock s
LEFT JOIN streamed_events e ON e.sku_id = s.sku_id AND event_ts > snapshot_date
GROUP BY 1, 2, 3
