SELECT table_name, newest_landed_at, age_hours,
    CASE WHEN age_hours IS NULL OR age_hours > 72 THEN 'error'
        WHEN age_hours > 24 THEN 'warn' ELSE 'pass' END AS status
FROM raw_table_summary
