SELECT supplier_id, supplier_name, tier, composite_score,
    row_number() OVER (ORDER BY composite_score DESC, supplier_id) AS position,
    row_number() OVER (PARTITION BY tier ORDER BY composite_score DESC, supplier_id)
        AS tier_position
FROM kpi_supplier_scorecard
