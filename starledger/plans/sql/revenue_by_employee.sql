SELECT s.employee_id, s.last_name, s.first_name,
       CAST(COALESCE(SUM(l.unit_price * l.quantity * (1 - l.discount)), 0) AS DOUBLE) AS revenue
FROM order_lines l
JOIN order_headers h ON h.order_id = l.order_id
JOIN staff s ON s.employee_id = h.employee_id
GROUP BY s.employee_id, s.last_name, s.first_name
