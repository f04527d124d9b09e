SELECT table_name[5:] AS dataset,
    CASE WHEN count(texts) > 0 THEN array_to_string(source_columns, ',') END AS header,
    count(texts) AS row_count,
    coalesce(sum(len([text FOR text IN texts IF coalesce(text, '') = ''])), 0)::BIGINT
        AS empty_fields,
    coalesce(sum(list_sum([length(text) FOR text IN texts])), 0)::BIGINT AS text_length
FROM table_layouts
LEFT JOIN exported_texts USING (table_name)
GROUP BY table_name, source_columns
