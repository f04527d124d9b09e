SELECT supplier_id, s.supplier_name, s.promised_lead_time_days, s.otd_rate, s.fill_rate,
    s.defect_ppm, s.composite_score,
    row_number() OVER (ORDER BY s.composite_score DESC, supplier_id) AS position,
    earlier.composite_score AS previous_score
FROM {kpi_supplier_scorecard ON cells_after_all_feeds} s
LEFT JOIN kpi_supplier_scorecard earlier USING (supplier_id)
