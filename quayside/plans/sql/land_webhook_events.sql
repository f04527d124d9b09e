SELECT * FROM {raw_material_flow_events ON cells_after_json}
