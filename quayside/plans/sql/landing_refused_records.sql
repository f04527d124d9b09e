WITH csv_faults AS (
    SELECT file_id, table_name, line_no, 'unknown_column' AS reason,
        unnest([
            name FOR name IN list_distinct(texts)
            IF name NOT IN source_columns OR len([1 FOR other IN texts IF other = name]) > 1
        ]) AS column_name
    FROM csv_rows
    JOIN table_layouts USING (table_name)
    WHERE is_header
    UNION ALL
    SELECT file_id, table_name, line_no, 'null_key',
        unnest([name FOR name, place IN key_columns IF row_key[place] IS NULL])
    FROM csv_records
    JOIN table_layouts USING (table_name)
),
parsed AS (
    SELECT * FROM json_records JOIN table_layouts USING (table_name) WHERE reason != 'malformed'
),
json_faults (feed_no, load_id, record_no, table_name, reason, column_name) AS (
    SELECT DISTINCT feed_no, load_id, 0, table_name, reason, '*'
    FROM json_records
    WHERE reason = 'malformed'
    UNION ALL
    SELECT feed_no, load_id, record_no, table_name, 'unknown_column',
        unnest([name FOR name IN list_distinct(names) IF name NOT IN source_columns])
    FROM parsed
    WHERE record_no = 1
    UNION ALL
    SELECT feed_no, load_id, record_no, table_name, 'null_key', key_columns[1]
    FROM parsed
    WHERE row_key[1] IS NULL
    UNION ALL
    SELECT feed_no, load_id, record_no, table_name, 'missing_field',
        unnest([
            name FOR name IN list_distinct(names)
            IF name NOT IN key_columns AND NOT list_contains(json_keys(record), name)
        ])
    FROM parsed
)
SELECT 'csv' AS feed, file_id AS load_id, line_no AS record_no, table_name, f.reason, column_name,
    line_text AS record_text
FROM csv_faults f
JOIN csv_loads l USING (file_id, table_name)
JOIN csv_drop_lines USING (file_id, line_no)
WHERE l.reason IS NOT NULL
UNION
SELECT if(feed_no = 2, 'catalog', 'webhook'), load_id, record_no, table_name, reason, column_name,
    payload
FROM json_faults
LEFT JOIN webhook_deliveries ON feed_no = 3 AND delivery_id = load_id
