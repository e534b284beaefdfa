SELECT order_id, product_id,
       CAST(unit_price * quantity * (1 - discount) AS DOUBLE) AS line_total
FROM order_lines
