-- The records of pages and deliveries. A load of the wrong shape has a single null record.
WITH loads AS (
    SELECT 2 AS feed_no, page_id AS load_id, 'raw_' || endpoint AS table_name,
        CASE WHEN json_type(try_cast(body AS JSON)) = 'ARRAY'
            THEN json_extract(try_cast(body AS JSON), '$[*]') ELSE [NULL] END AS records
    FROM catalog_pages
    WHERE endpoint IN ('suppliers', 'skus')
    UNION
    SELECT 3, delivery_id, 'raw_material_flow_events', [try_cast(payload AS JSON)]
    FROM webhook_deliveries
    WHERE json(try_cast(payload AS JSON))::VARCHAR IS DISTINCT FROM '{}'
),
records AS (
    SELECT * EXCLUDE (records), unnest(records) AS record,
        generate_subscripts(records, 1) AS record_no
    FROM loads
    JOIN table_layouts USING (table_name)
),
described AS (
    SELECT *,
        first([name FOR name IN json_keys(record) IF name != '_landed_at'])
            OVER (PARTITION BY feed_no, load_id ORDER BY record_no) AS names,
        [json_extract_string(record, key_columns[1])] AS row_key,
        json_type(record) = 'OBJECT'
            AND NOT list_has_any(json_type(record, '$.*'), ['OBJECT', 'ARRAY']) AS is_flat
    FROM records
)
SELECT feed_no, load_id, record_no, table_name, row_key, names, record,
    CASE WHEN bool_or(is_flat IS NOT TRUE) OVER whole THEN 'malformed'
        WHEN NOT list_has_all(source_columns, names) THEN 'unknown_column'
        WHEN bool_or(row_key[1] IS NULL) OVER whole THEN 'null_key'
        WHEN bool_or(NOT list_has_all(json_keys(record), names)) OVER whole THEN 'missing_field'
        END AS reason
FROM described
WINDOW whole AS (PARTITION BY feed_no, load_id)
