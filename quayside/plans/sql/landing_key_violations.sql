SELECT file_id, table_name, line_no, line_text
FROM csv_records
JOIN csv_drop_lines USING (file_id, line_no)
WHERE list_count(row_key) < len(row_key)
