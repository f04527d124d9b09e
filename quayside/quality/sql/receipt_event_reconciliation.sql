WITH booked AS (
    SELECT shipment_id, sku_id, sum(coalesce(received_qty, 0))::BIGINT AS booked_qty
    FROM stg_shipment_lines
    WHERE received_date IS NOT NULL
    GROUP BY ALL
),
scans AS (
    SELECT reference_id AS shipment_id, sku_id,
        (sum(coalesce(qty, 0)) FILTER (event_type = 'received'))::BIGINT AS scanned_qty,
        (sum(coalesce(qty, 0)) FILTER (event_type = 'putaway'))::BIGINT AS putaway_qty
    FROM stg_material_flow_events
    WHERE reference_type = 'shipment' AND event_type IN ('received', 'putaway')
    GROUP BY 1, 2
)
SELECT *,
    CASE WHEN booked_qty IS NULL THEN 'not_booked'
        WHEN scanned_qty IS NULL THEN 'not_scanned'
        WHEN booked_qty != scanned_qty THEN 'qty_differs'
        WHEN putaway_qty = booked_qty THEN 'matched'
        ELSE 'putaway_differs' END AS status
FROM booked
FULL JOIN scans USING (shipment_id, sku_id)
WHERE shipment_id IS NOT NULL AND sku_id IS NOT NULL
