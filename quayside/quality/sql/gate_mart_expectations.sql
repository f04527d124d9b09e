WITH expectations (check_no, expectation, violations) AS (
    SELECT 1, 'id_not_null', count(*) FROM kpi_supplier_scorecard WHERE supplier_id IS NULL
    UNION ALL
    SELECT 2, 'id_unique', count(*) - count(DISTINCT supplier_id) FROM kpi_supplier_scorecard
    UNION ALL
    SELECT 3, 'rates_in_range', count(*) FROM kpi_supplier_scorecard
    WHERE least(otd_rate, fill_rate) < 0 OR greatest(otd_rate, fill_rate) > 1
    UNION ALL
    SELECT 4, 'score_in_range', count(*) FROM kpi_supplier_scorecard
    WHERE composite_score NOT BETWEEN 0 AND 100
    UNION ALL
    SELECT 5, 'row_per_supplier', abs(count(*) - (SELECT count(*) FROM dim_supplier))
    FROM kpi_supplier_scorecard
)
SELECT *, violations = 0 AS passed FROM expectations
