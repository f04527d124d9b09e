SELECT check_no, table_name, row_count,
    (CASE WHEN check_no = 1 THEN 10 WHEN check_no >= 8 THEN 1000 ELSE 100 END)::BIGINT AS min_rows,
    row_count >= min_rows AS passed
FROM raw_table_summary
