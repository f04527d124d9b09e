SELECT * FROM fct_shipments
