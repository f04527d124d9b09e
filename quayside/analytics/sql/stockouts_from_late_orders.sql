WITH charged AS (
    SELECT DISTINCT supplier_id, s.sku_id, snapshot_date, daily_demand_qty
    FROM stg_inventory_snapshots s
    JOIN fct_purchase_order_lines l ON l.sku_id = s.sku_id
    WHERE in_stockout AND supplier_id IS NOT NULL AND snapshot_date > promised_date
        AND (received_date IS NULL OR snapshot_date < received_date)
)
SELECT supplier_id, count(*) AS stockout_days, count(DISTINCT sku_id) AS sku_count,
    coalesce(sum(daily_demand_qty), 0)::BIGINT AS demand_qty
FROM charged
GROUP BY supplier_id
