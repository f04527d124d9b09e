SELECT 1 AS feed_no, file_id AS load_id, line_no AS record_no, table_name, row_key, column_name,
    field_value AS value, TIMESTAMPTZ '2025-07-03 12:00:00+00' AS _landed_at
FROM csv_scan
JOIN csv_records USING (file_id, table_name, line_no)
JOIN csv_loads USING (file_id, table_name)
WHERE reason IS NULL
