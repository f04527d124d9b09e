WITH flagged AS (SELECT * FROM stg_inventory_snapshots WHERE in_stockout),
ends AS (
    SELECT f.sku_id, f.snapshot_date AS end_date, n.in_stockout IS NOT NULL AS recovered
    FROM flagged f
    LEFT JOIN stg_inventory_snapshots n
        ON n.sku_id = f.sku_id AND n.snapshot_date = f.snapshot_date + 1
    WHERE n.in_stockout IS NOT TRUE
)
SELECT f.sku_id, min(snapshot_date) AS start_date, end_date, count(*)::INTEGER AS day_count,
    coalesce(sum(daily_demand_qty), 0)::BIGINT AS demand_qty, recovered
FROM flagged f
ASOF JOIN ends e ON e.sku_id = f.sku_id AND f.snapshot_date <= e.end_date
GROUP BY ALL
