WITH places AS (SELECT *, generate_subscripts(names, 1)::INTEGER AS field_no FROM csv_records)
SELECT file_id, line_no, field_no, table_name,
    names[field_no] AS column_name, texts[field_no] AS field_value
FROM places
