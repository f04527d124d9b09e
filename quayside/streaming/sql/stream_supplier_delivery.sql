SELECT *
FROM {supplier_otd_rate ON cells_after_drop}
JOIN {supplier_lead_time ON cells_after_drop} USING (supplier_id)
