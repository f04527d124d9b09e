WITH falls AS (
    SELECT m.supplier_id, m.month, m.shipment_count, m.otd_rate, p.otd_rate AS previous_otd_rate,
        year(m.month) * 12 + month(m.month)
            - row_number() OVER (PARTITION BY m.supplier_id ORDER BY m.month) AS slide
    FROM monthly_delivery m
    JOIN monthly_delivery p
        ON p.supplier_id = m.supplier_id AND p.month + INTERVAL 1 MONTH = m.month
    WHERE m.otd_rate < p.otd_rate
)
SELECT * EXCLUDE (slide),
    (row_number() OVER (PARTITION BY supplier_id, slide ORDER BY month))::INTEGER AS months_falling
FROM falls
