SELECT * EXCLUDE (row_key) FROM typed_snapshots WHERE snapshot_date IS NOT NULL
