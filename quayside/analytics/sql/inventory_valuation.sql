WITH priced AS (
    SELECT s.sku_id, snapshot_date, on_hand_qty,
        first(unit_price ORDER BY order_date DESC, po_line_id DESC) AS order_price
    FROM stg_inventory_snapshots s
    LEFT JOIN fct_purchase_order_lines l
        ON l.sku_id = s.sku_id AND order_date <= snapshot_date AND unit_price IS NOT NULL
    WHERE on_hand_qty IS NOT NULL
    GROUP BY ALL
)
SELECT snapshot_date, abc_class, count(*) AS sku_count,
    count(*) - count(coalesce(order_price, unit_cost)) AS unpriced_skus,
    sum(on_hand_qty * coalesce(order_price, unit_cost, 0)::DECIMAL(38, 2)) AS stock_value
FROM priced
LEFT JOIN stg_skus USING (sku_id)
GROUP BY ALL
