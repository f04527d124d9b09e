WITH scans AS (
    SELECT sku_id, reference_id, event_type, sum(qty)::BIGINT AS units,
        min(event_ts) AS earliest, max(event_ts) AS latest
    FROM streamed_events
    WHERE sku_id IS NOT NULL AND reference_id IS NOT NULL
        AND qty IS NOT NULL AND event_ts IS NOT NULL
    GROUP BY ALL
)
SELECT sku_id, reference_id, r.units AS received_qty, coalesce(p.units, 0) AS putaway_qty,
    r.earliest AS received_date, p.latest AS putaway_date,
    greatest(0, received_qty - putaway_qty) AS waiting_qty,
    (putaway_date - received_date)::INTEGER AS dock_days
FROM (FROM scans WHERE event_type = 'received') r
LEFT JOIN (FROM scans WHERE event_type = 'putaway') p USING (sku_id, reference_id)
