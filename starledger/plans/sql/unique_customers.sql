SELECT COUNT(DISTINCT cm.customer_code) AS unique_customers
FROM order_lines l
JOIN order_headers h ON h.order_id = l.order_id
JOIN customer_master cm ON cm.customer_code = h.customer_code
