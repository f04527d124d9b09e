SELECT * FROM {raw_inventory_snapshots ON cells_after_drop}
