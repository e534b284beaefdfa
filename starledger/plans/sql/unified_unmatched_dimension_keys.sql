WITH a AS (
WITH l AS (SELECT order_id, product_id, unit_price * quantity * (1 - discount) AS amount
           FROM order_lines),
j AS (
  SELECT l.amount, h.order_id IS NOT NULL AS has_order, h.order_date,
         cm.customer_code IS NOT NULL AS c_ok, s.employee_id IS NOT NULL AS e_ok,
         c.shipper_id IS NOT NULL AS s_ok, p.product_id IS NOT NULL AS p_ok,
         pc.category_id IS NOT NULL AS k_ok
  FROM l
  LEFT JOIN order_headers h ON h.order_id = l.order_id
  LEFT JOIN customer_master cm ON cm.customer_code = h.customer_code
  LEFT JOIN staff s ON s.employee_id = h.employee_id
  LEFT JOIN carriers c ON c.shipper_id = h.ship_via
  LEFT JOIN product_master p ON p.product_id = l.product_id
  LEFT JOIN product_categories pc ON pc.category_id = p.category_id
)
SELECT 'order' AS lookup, COUNT(*) FILTER (WHERE NOT has_order) AS lines,
       CAST(COALESCE(SUM(amount) FILTER (WHERE NOT has_order), 0) AS DOUBLE) AS revenue FROM j
UNION ALL
SELECT 'date' AS lookup, COUNT(*) FILTER (WHERE has_order AND order_date IS NULL) AS lines,
       CAST(COALESCE(SUM(amount) FILTER (WHERE has_order AND order_date IS NULL), 0) AS DOUBLE) AS revenue FROM j
UNION ALL
SELECT 'customer' AS lookup, COUNT(*) FILTER (WHERE has_order AND NOT c_ok) AS lines,
       CAST(COALESCE(SUM(amount) FILTER (WHERE has_order AND NOT c_ok), 0) AS DOUBLE) AS revenue FROM j
UNION ALL
SELECT 'employee' AS lookup, COUNT(*) FILTER (WHERE has_order AND NOT e_ok) AS lines,
       CAST(COALESCE(SUM(amount) FILTER (WHERE has_order AND NOT e_ok), 0) AS DOUBLE) AS revenue FROM j
UNION ALL
SELECT 'shipper' AS lookup, COUNT(*) FILTER (WHERE has_order AND NOT s_ok) AS lines,
       CAST(COALESCE(SUM(amount) FILTER (WHERE has_order AND NOT s_ok), 0) AS DOUBLE) AS revenue FROM j
UNION ALL
SELECT 'product' AS lookup, COUNT(*) FILTER (WHERE NOT p_ok) AS lines,
       CAST(COALESCE(SUM(amount) FILTER (WHERE NOT p_ok), 0) AS DOUBLE) AS revenue FROM j
UNION ALL
SELECT 'category' AS lookup, COUNT(*) FILTER (WHERE p_ok AND NOT k_ok) AS lines,
       CAST(COALESCE(SUM(amount) FILTER (WHERE p_ok AND NOT k_ok), 0) AS DOUBLE) AS revenue FROM j
),
b AS (
  SELECT l.unit_price * l.quantity * (1 - l.discount) AS amount, o.order_id IS NOT NULL AS has_order, o.order_date,
         o.customer_id IN (SELECT id FROM bo_customers) AS c_ok, p.category, p.id IS NOT NULL AS p_ok,
         o.employee_id IN (SELECT id FROM bo_contacts WHERE list = 'employee') AS e_ok,
         COALESCE(o.shipper_id IN (SELECT id FROM bo_contacts WHERE list = 'shipper'), FALSE) AS s_ok
  FROM bo_order_lines l LEFT JOIN bo_orders o ON o.order_id = l.order_id
  LEFT JOIN (SELECT DISTINCT id, category FROM bo_products) p ON p.id = l.product_id
)
SELECT 'A' AS source_system, lookup, lines, revenue FROM a
UNION ALL
SELECT 'B' AS source_system, 'order' AS lookup, COUNT(*) FILTER (WHERE NOT has_order) AS lines,
       COALESCE(SUM(amount) FILTER (WHERE NOT has_order), 0) AS revenue FROM b
UNION ALL
SELECT 'B' AS source_system, 'date' AS lookup, COUNT(*) FILTER (WHERE has_order AND order_date IS NULL) AS lines,
       COALESCE(SUM(amount) FILTER (WHERE has_order AND order_date IS NULL), 0) AS revenue FROM b
UNION ALL
SELECT 'B' AS source_system, 'customer' AS lookup, COUNT(*) FILTER (WHERE has_order AND NOT c_ok) AS lines,
       COALESCE(SUM(amount) FILTER (WHERE has_order AND NOT c_ok), 0) AS revenue FROM b
UNION ALL
SELECT 'B' AS source_system, 'employee' AS lookup, COUNT(*) FILTER (WHERE has_order AND NOT e_ok) AS lines,
       COALESCE(SUM(amount) FILTER (WHERE has_order AND NOT e_ok), 0) AS revenue FROM b
UNION ALL
SELECT 'B' AS source_system, 'shipper' AS lookup, COUNT(*) FILTER (WHERE has_order AND NOT s_ok) AS lines,
       COALESCE(SUM(amount) FILTER (WHERE has_order AND NOT s_ok), 0) AS revenue FROM b
UNION ALL
SELECT 'B' AS source_system, 'product' AS lookup, COUNT(*) FILTER (WHERE NOT p_ok) AS lines,
       COALESCE(SUM(amount) FILTER (WHERE NOT p_ok), 0) AS revenue FROM b
UNION ALL
SELECT 'B' AS source_system, 'category' AS lookup, COUNT(*) FILTER (WHERE p_ok AND category IS NULL) AS lines,
       COALESCE(SUM(amount) FILTER (WHERE p_ok AND category IS NULL), 0) AS revenue FROM b
