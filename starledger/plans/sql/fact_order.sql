WITH dt AS (SELECT date, ROW_NUMBER() OVER (ORDER BY date) AS time_key
            FROM (SELECT DISTINCT CAST(order_date AS DATE) AS date FROM order_headers
                  WHERE order_date IS NOT NULL)),
dc AS (SELECT customer_code, ROW_NUMBER() OVER (ORDER BY customer_code) AS customer_key FROM customer_master),
dp AS (SELECT product_id, ROW_NUMBER() OVER (ORDER BY product_id) AS product_key FROM product_master),
de AS (SELECT employee_id, ROW_NUMBER() OVER (ORDER BY employee_id) AS employee_key FROM staff),
ds AS (SELECT shipper_id, ROW_NUMBER() OVER (ORDER BY shipper_id) AS shipper_key FROM carriers)
SELECT CAST(dt.time_key AS BIGINT) AS time_key, CAST(dc.customer_key AS BIGINT) AS customer_key,
       CAST(dp.product_key AS BIGINT) AS product_key, CAST(de.employee_key AS BIGINT) AS employee_key,
       CAST(ds.shipper_key AS BIGINT) AS shipper_key, l.quantity, l.unit_price, l.discount,
       CAST(l.unit_price * l.quantity * (1 - l.discount) AS DOUBLE) AS line_total
FROM order_lines l
LEFT JOIN order_headers h ON h.order_id = l.order_id
LEFT JOIN dt ON dt.date = CAST(h.order_date AS DATE)
LEFT JOIN dc ON dc.customer_code = h.customer_code
LEFT JOIN de ON de.employee_id = h.employee_id
LEFT JOIN ds ON ds.shipper_id = h.ship_via
LEFT JOIN dp ON dp.product_id = l.product_id
