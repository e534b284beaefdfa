SELECT time_key, customer_key, product_key, employee_key, shipper_key, quantity, unit_price, discount, line_total FROM (
WITH a AS (SELECT DISTINCT CAST(order_date AS DATE) AS date FROM order_headers WHERE order_date IS NOT NULL),
b AS (SELECT DISTINCT CAST(order_date AS DATE) AS date FROM bo_orders WHERE order_date IS NOT NULL
      EXCEPT SELECT date FROM a),
ut AS (SELECT date, ROW_NUMBER() OVER (ORDER BY s, date) AS time_key
       FROM (SELECT 0 AS s, date FROM a UNION ALL SELECT 1, date FROM b)),
dc AS (SELECT customer_code, ROW_NUMBER() OVER (ORDER BY customer_code) AS k FROM customer_master),
nc AS (SELECT COUNT(*) AS n FROM customer_master),
bc AS (SELECT id, (SELECT n FROM nc) + ROW_NUMBER() OVER (ORDER BY id) AS k FROM bo_customers),
dp AS (SELECT product_id, ROW_NUMBER() OVER (ORDER BY product_id) AS k FROM product_master),
np AS (SELECT COUNT(*) AS n FROM product_master),
bp AS (SELECT id, MIN(k) AS k FROM (SELECT id, (SELECT n FROM np) + ROW_NUMBER() OVER (ORDER BY id) AS k
       FROM bo_products) GROUP BY id),
de AS (SELECT employee_id, ROW_NUMBER() OVER (ORDER BY employee_id) AS k FROM staff),
ne AS (SELECT COUNT(*) AS n FROM staff),
be AS (SELECT id, MIN(k) AS k FROM (SELECT id, (SELECT n FROM ne) + ROW_NUMBER() OVER (ORDER BY id) AS k
       FROM bo_contacts WHERE list = 'employee') GROUP BY id),
ds AS (SELECT shipper_id, ROW_NUMBER() OVER (ORDER BY shipper_id) AS k FROM carriers),
ns AS (SELECT COUNT(*) AS n FROM carriers),
bs AS (SELECT id, MIN(k) AS k FROM (SELECT id, (SELECT n FROM ns) + ROW_NUMBER() OVER (ORDER BY id) AS k
       FROM bo_contacts WHERE list = 'shipper') GROUP BY id)
SELECT 'A' AS source_system, l.order_id, CAST(ut.time_key AS BIGINT) AS time_key,
       CAST(dc.k AS BIGINT) AS customer_key, CAST(dp.k AS BIGINT) AS product_key,
       CAST(de.k AS BIGINT) AS employee_key, CAST(ds.k AS BIGINT) AS shipper_key,
       CAST(l.quantity AS DOUBLE) AS quantity, CAST(l.unit_price AS DOUBLE) AS unit_price,
       CAST(l.discount AS DOUBLE) AS discount,
       CAST(l.unit_price * l.quantity * (1 - l.discount) AS DOUBLE) AS line_total
FROM order_lines l
LEFT JOIN order_headers h ON h.order_id = l.order_id
LEFT JOIN ut ON ut.date = CAST(h.order_date AS DATE)
LEFT JOIN dc ON dc.customer_code = h.customer_code
LEFT JOIN dp ON dp.product_id = l.product_id
LEFT JOIN de ON de.employee_id = h.employee_id
LEFT JOIN ds ON ds.shipper_id = h.ship_via
UNION ALL
SELECT 'B', l.order_id, CAST(ut.time_key AS BIGINT), CAST(bc.k AS BIGINT), CAST(bp.k AS BIGINT),
       CAST(be.k AS BIGINT), CAST(bs.k AS BIGINT), l.quantity, l.unit_price, l.discount,
       l.unit_price * l.quantity * (1 - l.discount)
FROM bo_order_lines l
LEFT JOIN bo_orders o ON o.order_id = l.order_id
LEFT JOIN ut ON ut.date = CAST(o.order_date AS DATE)
LEFT JOIN bc ON bc.id = o.customer_id
LEFT JOIN bp ON bp.id = l.product_id
LEFT JOIN be ON be.id = o.employee_id
LEFT JOIN bs ON bs.id = CAST(o.shipper_id AS BIGINT)
)
