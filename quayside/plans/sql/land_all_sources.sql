WITH applied AS (
    SELECT feed_no, load_id, record_no, table_name, row_key FROM csv_writes
    UNION
    SELECT feed_no, load_id, record_no, table_name, row_key FROM json_writes
),
sizes AS (
    SELECT table_name, count(DISTINCT row_key) AS keys, count(value) AS filled
    FROM cells_after_all_feeds
    GROUP BY 1
)
SELECT table_name,
    count(*) FILTER (feed_no = 1) AS csv_rows,
    count(*) FILTER (feed_no = 2) AS catalog_rows,
    count(*) FILTER (feed_no = 3) AS webhook_rows,
    count(DISTINCT row_key) AS keys_written,
    coalesce(keys, 0) AS row_count,
    coalesce(keys * len(source_columns) - filled, 0) AS null_values
FROM table_layouts
LEFT JOIN sizes USING (table_name)
LEFT JOIN applied USING (table_name)
GROUP BY ALL
