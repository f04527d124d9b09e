-- The reference files have landed before those of procurement.
SELECT DISTINCT ON (table_name, row_key, column_name) *
FROM (
    FROM raw_cells
    UNION ALL BY NAME
    FROM csv_writes WHERE table_name NOT IN ('raw_inventory_snapshots', 'raw_material_flow_events')
)
ORDER BY feed_no DESC, load_id DESC, record_no DESC
