SELECT c.shipper_id, c.company_name, COUNT(*) AS lines,
       CAST(COALESCE(SUM(l.unit_price * l.quantity * (1 - l.discount)), 0) AS DOUBLE) AS revenue
FROM order_lines l
JOIN order_headers h ON h.order_id = l.order_id
JOIN carriers c ON c.shipper_id = h.ship_via
GROUP BY c.shipper_id, c.company_name
