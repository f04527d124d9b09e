-- The header and the records of each file, split into fields.
WITH tokens AS (
    SELECT file_id, table_name, line_no,
        regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1) AS fields
    FROM csv_drop_lines
    JOIN table_layouts ON file_name = table_name[5:] || '.csv'
    WHERE line_text != '' AND NOT (line_no = 1 AND line_text LIKE '#%')
)
SELECT file_id, table_name, line_no,
    line_no = min(line_no) OVER (PARTITION BY file_id, table_name) AS is_header,
    [
        replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
            || regexp_replace(field, '^"(?:[^"]|"")*"?', '')
        FOR field IN fields
    ] AS texts
FROM tokens
