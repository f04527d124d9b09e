SELECT * FROM {kpi_sku_inventory ON cells_after_drop}
