WITH RECURSIVE links AS (
    SELECT table_name, array_to_string(row_key, '|') AS row_key, column_name, parent_table, value
    FROM raw_cells
    JOIN audit_foreign_keys USING (column_name)
    WHERE table_name = child_table
),
faults (table_name, row_key, rank, column_name) AS (
    (
        SELECT table_name, row_key, 1, column_name FROM staging_cast_failures
        UNION ALL
        SELECT l.table_name, l.row_key, 2, l.column_name
        FROM links l
        ANTI JOIN raw_cells p ON p.table_name = l.parent_table AND p.row_key[1] = l.value
    )
    UNION
    SELECT l.table_name, l.row_key, 3, l.column_name
    FROM links l
    JOIN faults p ON p.table_name = l.parent_table AND p.row_key = l.value
)
SELECT DISTINCT ON (table_name, row_key) table_name, row_key,
    ['unreadable', 'orphan', 'parent_quarantined'][rank] AS reason, column_name
FROM faults
JOIN table_layouts USING (table_name)
ORDER BY rank, list_position(source_columns, column_name)
