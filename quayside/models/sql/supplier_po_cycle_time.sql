SELECT supplier_id, round(sum(cycle_time_days) * 10 / count(*)) / 10 AS avg_po_cycle_time_days
FROM int_po_cycle
WHERE cycle_time_days IS NOT NULL
GROUP BY supplier_id
