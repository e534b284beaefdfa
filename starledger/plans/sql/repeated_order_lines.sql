SELECT order_id, product_id, unit_price, quantity, discount, COUNT(*) AS copies
FROM order_lines
GROUP BY ALL
HAVING COUNT(*) >= 2
