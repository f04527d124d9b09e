WITH cells (check_name, id, value) AS (
    SELECT unnest(['scorecard.otd_rate', 'scorecard.fill_rate', 'scorecard.composite_score']),
        supplier_id, unnest([otd_rate, fill_rate, composite_score])
    FROM kpi_supplier_scorecard
    UNION ALL
    SELECT 'sku_inventory.stockout_frequency', sku_id, stockout_frequency FROM kpi_sku_inventory
    UNION ALL
    SELECT 'po_lines.line_fill_rate', po_line_id, line_fill_rate FROM fct_purchase_order_lines
)
SELECT * FROM cells
WHERE value NOT BETWEEN 0 AND if(check_name = 'scorecard.composite_score', 100, 1)
