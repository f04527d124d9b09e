WITH history AS (
    SELECT sku_id, abc_class, count(*) AS snapshot_days,
        round(sum(on_hand_qty) * 10 / count(on_hand_qty)) / 10 AS avg_on_hand,
        sum(daily_demand_qty)::BIGINT AS total_demand
    FROM stg_inventory_snapshots
    LEFT JOIN stg_skus USING (sku_id)
    GROUP BY ALL
)
SELECT *
FROM history
JOIN sku_days_of_supply USING (sku_id)
JOIN sku_stockout_frequency USING (sku_id)
JOIN sku_inventory_turns USING (sku_id)
