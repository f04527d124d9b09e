WITH earlier AS (SELECT * FROM kpi_supplier_monthly WHERE supplier_month_key IS NOT NULL),
later AS (
    SELECT * FROM {kpi_supplier_monthly ON cells_after_drop} WHERE supplier_month_key IS NOT NULL
)
SELECT *,
    if(supplier_month_key IN (SELECT supplier_month_key FROM earlier), 'update', 'insert')
        AS change_type
FROM (FROM later EXCEPT FROM earlier)
UNION ALL BY NAME
SELECT supplier_month_key, supplier_id, month, 'delete' AS change_type
FROM earlier
ANTI JOIN later USING (supplier_month_key)
