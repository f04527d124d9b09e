SELECT * EXCLUDE (names, record, reason), json_extract_string(record, column_name) AS value,
    TIMESTAMPTZ '2025-07-03 12:00:00+00' AS _landed_at
FROM (SELECT *, unnest(names) AS column_name FROM json_records WHERE reason IS NULL)
