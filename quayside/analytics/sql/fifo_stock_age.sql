WITH lots AS (
    SELECT sku_id, shipment_line_id, received_date,
        least(received_qty,
            on_hand_qty::BIGINT + received_qty - sum(received_qty) OVER newest_first)::BIGINT
            AS remaining_qty,
        (snapshot_date - received_date)::INTEGER AS age_days
    FROM latest_stock
    JOIN stg_shipment_lines USING (sku_id)
    WHERE received_qty > 0 AND received_date <= snapshot_date
    WINDOW newest_first AS (PARTITION BY sku_id ORDER BY received_date DESC, shipment_line_id DESC)
    QUALIFY remaining_qty > 0
)
SELECT * FROM lots
UNION ALL
SELECT sku_id, NULL, NULL, (on_hand_qty - coalesce(sum(remaining_qty), 0))::BIGINT AS untraced, NULL
FROM latest_stock
LEFT JOIN lots USING (sku_id)
GROUP BY sku_id, on_hand_qty
HAVING untraced > 0
