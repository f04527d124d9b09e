SELECT supplier_id, date_trunc('month', received_date)::DATE AS month,
    count(*) AS shipment_count,
    round(count(*) FILTER (is_on_time) * 1e4 / count(*)) / 1e4 AS otd_rate,
    round(sum(lead_time_days) * 10 / count(lead_time_days)) / 10 AS avg_lead_time_days
FROM fct_shipments
GROUP BY ALL
