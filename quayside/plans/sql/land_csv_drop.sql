WITH sizes AS (SELECT table_name, count(DISTINCT row_key) AS keys FROM cells_after_drop GROUP BY 1)
SELECT table_name,
    count(file_id) - count(reason) AS files_landed,
    count(reason) AS files_refused,
    coalesce(sum(record_count) FILTER (reason IS NULL), 0)::BIGINT AS rows_upserted,
    coalesce(keys, 0) - s.row_count AS keys_inserted,
    coalesce(keys, 0) AS row_count
FROM raw_table_summary s
LEFT JOIN sizes USING (table_name)
LEFT JOIN csv_loads USING (table_name)
GROUP BY table_name, keys, s.row_count
