SELECT * FROM {stg_material_flow_events ON streamed_cells}
