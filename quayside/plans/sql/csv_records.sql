SELECT file_id, table_name, r.line_no, h.texts AS names, r.texts,
    [r.texts[list_position(h.texts, name)] FOR name IN key_columns] AS row_key
FROM csv_rows r
JOIN csv_rows h USING (file_id, table_name)
JOIN table_layouts USING (table_name)
WHERE h.is_header AND NOT r.is_header
