SELECT * EXCLUDE (line_value) FROM fct_purchase_order_lines
