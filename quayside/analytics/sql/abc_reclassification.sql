SELECT sku_id, abc_class, coalesce(total, 0)::BIGINT AS total_demand,
    row_number() OVER by_demand AS position,
    CASE WHEN row_number() OVER by_demand <= count(*) OVER () / 5 THEN 'A'
        WHEN row_number() OVER by_demand <= count(*) OVER () / 2 THEN 'B'
        ELSE 'C' END AS derived_class,
    sum(total_demand) OVER by_demand / nullif(sum(total_demand) OVER (), 0) AS cumulative_share
FROM stg_skus
LEFT JOIN sku_demand_totals USING (sku_id)
WINDOW by_demand AS (ORDER BY coalesce(total, 0) DESC, sku_id)
