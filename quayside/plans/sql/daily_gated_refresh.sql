WITH stages (stage_no, stage, run, failed) AS (
    SELECT 1, 'land', count(*), count(*) FILTER (reason IS NOT NULL OR file_id IS NULL)
    FROM table_layouts
    LEFT JOIN csv_loads USING (table_name)
    UNION ALL
    SELECT * FROM {check_stages ON cells_after_drop}
)
SELECT stage_no, stage, run::BIGINT AS checks_run, failed::BIGINT AS checks_failed,
    stage_no IS NOT DISTINCT FROM min(stage_no) FILTER (failed > 0) OVER () AS fails_run
FROM stages
