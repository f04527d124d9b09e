SELECT supplier_id, count(*) AS shipment_count,
    round(count(*) FILTER (is_on_time) * 1e4 / count(*)) / 1e4 AS otd_rate
FROM fct_shipments
GROUP BY supplier_id
