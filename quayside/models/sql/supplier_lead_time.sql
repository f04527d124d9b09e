SELECT supplier_id,
    round(sum(lead_time_days) * 10 / count(lead_time_days)) / 10 AS avg_lead_time_days
FROM fct_shipments
GROUP BY supplier_id
