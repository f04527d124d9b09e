SELECT DISTINCT ON (table_name, row_key, column_name) *
FROM (
    FROM raw_cells
    UNION ALL BY NAME
    FROM csv_writes WHERE table_name IN ('raw_suppliers', 'raw_skus')
)
ORDER BY feed_no DESC, load_id DESC, record_no DESC
