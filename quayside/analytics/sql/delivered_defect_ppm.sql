WITH sent AS (
    SELECT supplier_id, count(*) AS lots, sum(inspected_qty) AS inspected,
        sum(defect_qty) AS defects, sum(defect_qty) FILTER (second_source) AS passed_on
    FROM lot_trace
    WHERE supplier_id IS NOT NULL
    GROUP BY ALL
),
blamed AS (
    SELECT primary_supplier_id AS supplier_id, sum(defect_qty) AS taken_on
    FROM lot_trace
    WHERE second_source
    GROUP BY ALL
)
SELECT supplier_id, coalesce(lots, 0) AS lot_count, coalesce(inspected, 0)::BIGINT AS inspected_qty,
    coalesce(defects, 0)::BIGINT AS defect_qty,
    coalesce(passed_on, 0)::BIGINT AS defects_charged_to_others,
    coalesce(taken_on, 0)::BIGINT AS defects_of_others,
    round(defects * 1e7 / nullif(inspected, 0)) / 10 AS defect_ppm
FROM sent
FULL JOIN blamed USING (supplier_id)
