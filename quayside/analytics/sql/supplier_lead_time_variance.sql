SELECT supplier_id, count(*) AS shipment_count, avg(lead_time_days) AS mean_days,
    var_samp(lead_time_days) AS variance_days,
    list_sort(list(lead_time_days))[(count(*) + 1) // 2] AS median_days,
    list_sort(list(lead_time_days))[(9 * count(*) + 9) // 10] AS p90_days
FROM fct_shipments
WHERE supplier_id IS NOT NULL AND lead_time_days IS NOT NULL
GROUP BY supplier_id
