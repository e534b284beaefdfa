SELECT 'A' AS source_system, l.order_id, l.product_id, h.order_date,
       CAST(l.unit_price * l.quantity * (1 - l.discount) AS DOUBLE) AS line_total
FROM order_lines l LEFT JOIN order_headers h ON h.order_id = l.order_id
UNION ALL
SELECT 'B', l.order_id, l.product_id, o.order_date, l.unit_price * l.quantity * (1 - l.discount)
FROM bo_order_lines l LEFT JOIN bo_orders o ON o.order_id = l.order_id
