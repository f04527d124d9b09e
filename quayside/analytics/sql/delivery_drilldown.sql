WITH shipments AS (
    SELECT f.*, tier, date_trunc('month', received_date)::DATE AS month
    FROM fct_shipments f
    LEFT JOIN stg_suppliers USING (supplier_id)
)
SELECT grouping(tier) = 0 AS by_tier, grouping(carrier) = 0 AS by_carrier,
    grouping(month) = 0 AS by_month, tier, carrier, month,
    count(*) AS shipment_count,
    count(DISTINCT supplier_id) AS supplier_count,
    round(count(*) FILTER (is_on_time) * 1e4 / count(*)) / 1e4 AS otd_rate,
    round(sum(lead_time_days) * 10 / count(lead_time_days)) / 10 AS avg_lead_time_days
FROM shipments
GROUP BY CUBE (tier, carrier, month)
HAVING count(*) > 0
