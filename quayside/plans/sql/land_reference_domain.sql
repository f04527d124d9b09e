SELECT * FROM {raw_skus ON cells_after_drop}
