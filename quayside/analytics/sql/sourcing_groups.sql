WITH RECURSIVE links AS (
    SELECT DISTINCT supplier_id, sku_id
    FROM fct_purchase_order_lines
    WHERE supplier_id IS NOT NULL AND sku_id IS NOT NULL
),
neighbours AS (
    SELECT DISTINCT a.supplier_id, b.supplier_id AS other FROM links a JOIN links b USING (sku_id)
),
reachable AS (
    SELECT * FROM neighbours
    UNION
    SELECT r.supplier_id, n.other FROM reachable r JOIN neighbours n ON n.supplier_id = r.other
),
members AS (SELECT supplier_id, min(other) AS group_id FROM reachable GROUP BY supplier_id),
sized AS (
    SELECT supplier_id, group_id,
        count(DISTINCT supplier_id) OVER (PARTITION BY group_id) AS group_suppliers,
        count(DISTINCT sku_id) OVER (PARTITION BY group_id) AS group_skus,
        count(*) OVER (PARTITION BY sku_id) AS sources
    FROM members
    JOIN links USING (supplier_id)
)
SELECT * EXCLUDE (sources), count(*) FILTER (sources = 1) AS sole_source_skus
FROM sized
GROUP BY 1, 2, 3, 4
