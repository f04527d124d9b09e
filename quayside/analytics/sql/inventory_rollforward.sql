WITH RECURSIVE balances (sku_id, stock_date, received_qty, demand_qty, balance_qty, lost_qty) AS (
    SELECT sku_id, min(day), NULL::BIGINT, NULL::BIGINT,
        arg_min(on_hand_qty, day)::BIGINT, NULL::BIGINT
    FROM stg_inventory_snapshots
    JOIN horizon_days ON day = snapshot_date
    WHERE on_hand_qty IS NOT NULL
    GROUP BY sku_id
    UNION ALL
    SELECT b.sku_id, b.stock_date + 1,
        coalesce(r.received_qty, 0) AS came,
        coalesce(s.daily_demand_qty, 0) AS went,
        greatest(0, b.balance_qty + came - went),
        greatest(0, went - came - b.balance_qty)
    FROM balances b
    LEFT JOIN daily_receipts r ON r.sku_id = b.sku_id AND r.received_date = b.stock_date + 1
    LEFT JOIN stg_inventory_snapshots s
        ON s.sku_id = b.sku_id AND s.snapshot_date = b.stock_date + 1
    WHERE b.stock_date < DATE '2025-06-29'
)
SELECT *, balance_qty = 0 AS in_stockout FROM balances WHERE lost_qty IS NOT NULL
