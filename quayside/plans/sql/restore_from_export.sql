WITH cells AS (
    SELECT table_name, unnest(source_columns) AS column_name, texts IS NOT NULL AS is_row,
        coalesce(unnest(texts), '') AS text
    FROM table_layouts
    LEFT JOIN exported_texts USING (table_name)
)
SELECT table_name, column_name,
    count(*) FILTER (is_row) AS row_count,
    count(*) FILTER (is_row AND text = '') AS empty_values,
    count(*) FILTER (regexp_matches(text, '[\r\n]')) AS multiline_values,
    count(DISTINCT text) FILTER (is_row) AS distinct_values,
    sum(length(text))::BIGINT AS text_length
FROM cells
GROUP BY ALL
