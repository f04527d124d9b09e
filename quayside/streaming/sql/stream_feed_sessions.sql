WITH gaps AS (
    SELECT *, (epoch_us(received_at) - epoch_us(lag(received_at) OVER in_order)) / 3.6e9 AS gap
    FROM (SELECT DISTINCT delivery_id, received_at FROM webhook_deliveries)
    WINDOW in_order AS (ORDER BY received_at, delivery_id)
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 1) OVER (ORDER BY received_at, delivery_id) AS session
    FROM gaps
)
SELECT min(received_at) AS first_received_at, max(received_at) AS last_received_at,
    count(*) AS deliveries,
    first(gap ORDER BY received_at, delivery_id) AS silence_hours,
    coalesce(silence_hours > 48, false) AS stale
FROM numbered
GROUP BY session
