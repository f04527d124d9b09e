SELECT sku_id, received_date, sum(received_qty)::BIGINT AS received_qty, count(*) AS line_count
FROM stg_shipment_lines
JOIN horizon_days ON day = received_date
WHERE sku_id IS NOT NULL AND received_qty IS NOT NULL
GROUP BY ALL
