WITH open_lines AS (
    SELECT l.* FROM fct_purchase_order_lines l JOIN stg_purchase_orders USING (po_id)
    WHERE status = 'open'
),
days_ahead AS (
    SELECT *, unnest(range(46))::INTEGER AS k
    FROM latest_stock
    JOIN sku_demand_totals USING (sku_id)
    WHERE total > 0
),
projected AS (
    SELECT d.*, sum(greatest(0, ordered_qty - received_qty)) AS arrived
    FROM days_ahead d
    LEFT JOIN open_lines l ON l.sku_id = d.sku_id
        AND promised_date > snapshot_date AND promised_date <= snapshot_date + k
    GROUP BY ALL
)
SELECT sku_id, snapshot_date, on_hand_qty, total / days AS avg_daily_demand,
    max(arrived)::BIGINT AS inbound_qty,
    min(snapshot_date + k) FILTER ((on_hand_qty + arrived) * days <= k * total) AS stockout_date
FROM projected
GROUP BY 1, 2, 3, 4
