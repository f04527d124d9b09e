WITH new_keys AS (
    SELECT table_name, row_key FROM cells_after_all_feeds
    EXCEPT
    SELECT table_name, row_key FROM raw_cells
)
SELECT table_name, array_to_string(row_key, '|') AS row_key, column_name, 'update' AS change_type,
    earlier.value AS old_value, later.value AS new_value
FROM raw_cells earlier
JOIN cells_after_all_feeds later USING (table_name, row_key, column_name)
WHERE earlier.value IS DISTINCT FROM later.value
UNION ALL
SELECT table_name, array_to_string(row_key, '|'), '*', 'insert', NULL, NULL FROM new_keys
