SELECT CAST(COALESCE(SUM(unit_price * quantity * (1 - discount)), 0) AS DOUBLE) AS revenue
FROM order_lines
