SELECT supplier_id, round(sum(received_qty) * 1e4 / nullif(sum(ordered_qty), 0)) / 1e4 AS fill_rate
FROM fct_purchase_order_lines
GROUP BY supplier_id
