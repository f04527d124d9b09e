SELECT 'csv' AS feed, file_id AS load_id, table_name, reason FROM csv_loads WHERE reason IS NOT NULL
UNION
SELECT if(feed_no = 2, 'catalog', 'webhook'), load_id, table_name, reason
FROM json_records
WHERE reason IS NOT NULL
