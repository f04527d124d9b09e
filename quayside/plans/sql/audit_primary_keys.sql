WITH keys AS (
    SELECT file_id, table_name, row_key, count(*) AS records
    FROM csv_records
    WHERE list_count(row_key) = len(row_key) AND NOT list_contains(row_key, '')
    GROUP BY ALL
)
SELECT file_id, table_name, record_count,
    (record_count - coalesce(sum(records), 0))::BIGINT AS blank_keys,
    count(row_key) AS distinct_keys,
    count(*) FILTER (records > 1) AS repeated_keys,
    record_count > 0 AND blank_keys = 0 AND repeated_keys = 0 AS passed
FROM csv_loads
LEFT JOIN keys USING (file_id, table_name)
GROUP BY 1, 2, 3
