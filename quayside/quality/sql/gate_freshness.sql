SELECT check_no, table_name, newest_landed_at, age_hours, coalesce(age_hours <= 48, false) AS passed
FROM raw_table_summary
