WITH files AS (
    SELECT DISTINCT file_id, l.*
    FROM csv_drop_lines
    JOIN table_layouts l ON file_name = table_name[5:] || '.csv'
)
SELECT file_id, table_name, count(line_no) AS record_count,
    CASE WHEN bool_or(len(list_intersect(names, source_columns)) < len(names)) THEN 'unknown_column'
        WHEN bool_or(list_count(row_key) < len(row_key)) THEN 'null_key' END AS reason
FROM files
LEFT JOIN csv_records USING (file_id, table_name)
GROUP BY file_id, table_name
