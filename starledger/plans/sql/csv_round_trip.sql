SELECT * FROM bo_orders
