SELECT 2, 'model_tests', sum(tests_run), sum(tests_failed) FROM build_marts
UNION ALL
SELECT 3, 'freshness', count(*),
    count(*) FILTER ((newest_landed_at >= TIMESTAMPTZ '2025-07-01 12:00:00+00') IS NOT TRUE)
FROM raw_table_summary
UNION ALL SELECT 4, 'row_count', count(*), count(*) FILTER (NOT passed) FROM gate_row_counts
UNION ALL SELECT 5, 'null_rate', count(*), count(*) FILTER (NOT passed) FROM gate_null_rates
UNION ALL SELECT 6, 'mart_quality', count(*), count(*) FILTER (NOT passed)
FROM gate_mart_expectations
