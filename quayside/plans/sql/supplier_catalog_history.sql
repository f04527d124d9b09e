WITH writes AS (SELECT * FROM json_writes WHERE table_name = 'raw_suppliers'),
states AS (
    SELECT row_key[1] AS supplier_id, page.load_id,
        last(value ORDER BY w.load_id, record_no) FILTER (column_name = 'tier') AS tier,
        last(value ORDER BY w.load_id, record_no) FILTER (column_name = 'promised_lead_time_days')
            AS promised_lead_time_days
    FROM (SELECT DISTINCT row_key, load_id FROM writes) page
    JOIN writes w USING (row_key)
    WHERE w.load_id <= page.load_id
    GROUP BY 1, 2
),
starts AS (
    SELECT * FROM states
    QUALIFY [tier, promised_lead_time_days] IS DISTINCT FROM
        lag([tier, promised_lead_time_days]) OVER (PARTITION BY supplier_id ORDER BY load_id)
)
SELECT supplier_id, (row_number() OVER versions)::INTEGER AS version_no, tier,
    promised_lead_time_days, fetched_at AS valid_from, lead(fetched_at) OVER versions AS valid_to
FROM starts
JOIN catalog_pages ON page_id = load_id
WINDOW versions AS (PARTITION BY supplier_id ORDER BY load_id)
