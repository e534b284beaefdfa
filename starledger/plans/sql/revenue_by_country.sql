SELECT cm.country, CAST(COALESCE(SUM(l.unit_price * l.quantity * (1 - l.discount)), 0) AS DOUBLE) AS revenue
FROM order_lines l
JOIN order_headers h ON h.order_id = l.order_id
JOIN customer_master cm ON cm.customer_code = h.customer_code
WHERE cm.country IS NOT NULL
GROUP BY cm.country
