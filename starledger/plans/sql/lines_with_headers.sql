SELECT l.order_id, l.product_id, l.unit_price, l.quantity, l.discount,
       h.customer_code, h.employee_id, h.ship_via, h.order_date
FROM order_lines l LEFT JOIN order_headers h ON h.order_id = l.order_id
