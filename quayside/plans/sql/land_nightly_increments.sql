WITH runs AS (
    SELECT make_date(2025, 7, day) AS run_date,
        (make_date(2025, 7, day) || ' 12:00:00+00')::TIMESTAMPTZ AS clock
    FROM (VALUES (1), (2), (3), (6)) days (day)
),
arrivals AS (
    SELECT file_id, 'raw_' || file_name[:-5] AS table_name, max(epoch_us(dropped_at)) AS arrived
    FROM csv_drop_lines
    GROUP BY ALL
),
taken AS (
    SELECT *, (SELECT min(clock) FROM runs WHERE epoch_us(clock) >= arrived) AS taken_at
    FROM csv_loads
    JOIN arrivals USING (file_id, table_name)
),
writes AS (
    SELECT DISTINCT table_name, row_key, _landed_at, NULL AS taken_at FROM raw_cells
    UNION ALL
    SELECT table_name, row_key, taken_at, taken_at
    FROM csv_records
    JOIN taken USING (file_id, table_name)
    WHERE reason IS NULL AND taken_at IS NOT NULL
)
SELECT run_date, l.table_name, files.*, state.*,
    coalesce(epoch(clock) - epoch(newest_landed_at) <= 48 * 3600, false) AS is_fresh,
    is_fresh AND files_landed > 0 AND files_refused = 0 AS passed
FROM table_layouts l, runs,
LATERAL (
    SELECT count(*) - count(reason) AS files_landed, count(reason) AS files_refused,
        coalesce(sum(record_count) FILTER (reason IS NULL), 0)::BIGINT AS rows_upserted
    FROM taken t
    WHERE t.table_name = l.table_name AND taken_at = clock
) files,
LATERAL (
    SELECT count(DISTINCT row_key) AS row_count, max(_landed_at) AS newest_landed_at
    FROM writes w
    WHERE w.table_name = l.table_name AND coalesce(taken_at <= clock, true)
) state
