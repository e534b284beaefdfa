SELECT l.order_id, o.customer_id AS customer_key, l.product_id AS product_key,
       o.employee_id AS employee_key, CAST(o.shipper_id AS BIGINT) AS shipper_key,
       l.quantity, l.unit_price, l.discount,
       l.unit_price * l.quantity * (1 - l.discount) AS line_total, o.order_date
FROM bo_order_lines l LEFT JOIN bo_orders o ON o.order_id = l.order_id
