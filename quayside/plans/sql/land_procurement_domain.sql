SELECT * FROM {raw_purchase_orders ON cells_after_drop}
