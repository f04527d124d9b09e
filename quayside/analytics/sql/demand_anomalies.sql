WITH judged AS (
    SELECT s.sku_id, s.snapshot_date, s.daily_demand_qty,
        count(h.daily_demand_qty)::INTEGER AS history_days,
        avg(h.daily_demand_qty) AS mean_demand,
        stddev_samp(h.daily_demand_qty) AS sd_demand
    FROM stg_inventory_snapshots s
    JOIN stg_inventory_snapshots h
        ON h.sku_id = s.sku_id AND s.snapshot_date - h.snapshot_date BETWEEN 1 AND 28
    GROUP BY ALL
    HAVING history_days >= 14 AND min(h.daily_demand_qty) < max(h.daily_demand_qty)
)
SELECT *, (daily_demand_qty - mean_demand) / nullif(sd_demand, 0) AS z_score
FROM judged
WHERE round(abs(z_score), 6) > 3
