SELECT l.order_id, l.product_id, h.customer_code, h.employee_id, h.ship_via, h.order_date,
       l.quantity, l.unit_price, l.discount,
       CAST(l.unit_price * l.quantity * (1 - l.discount) AS DOUBLE) AS line_total
FROM order_lines l LEFT JOIN order_headers h ON h.order_id = l.order_id
