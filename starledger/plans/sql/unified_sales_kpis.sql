WITH bp AS (SELECT id, MIN(product_name) AS product_name FROM bo_products GROUP BY id),
ul AS (
  SELECT year(h.order_date) AS year,
         CASE WHEN cm.customer_code IS NOT NULL THEN 'A:' || cm.customer_code END AS customer,
         p.product_name, CAST(l.unit_price * l.quantity * (1 - l.discount) AS DOUBLE) AS v
  FROM order_lines l
  JOIN order_headers h ON h.order_id = l.order_id AND h.order_date IS NOT NULL
  LEFT JOIN customer_master cm ON cm.customer_code = h.customer_code
  LEFT JOIN product_master p ON p.product_id = l.product_id
  UNION ALL
  SELECT year(o.order_date),
         CASE WHEN c.id IS NOT NULL THEN 'B:' || CAST(c.id AS VARCHAR) END,
         bp.product_name, l.unit_price * l.quantity * (1 - l.discount)
  FROM bo_order_lines l
  JOIN bo_orders o ON o.order_id = l.order_id AND o.order_date IS NOT NULL
  LEFT JOIN (SELECT DISTINCT id FROM bo_customers) c ON c.id = o.customer_id
  LEFT JOIN bp ON bp.id = l.product_id
),
prod AS (SELECT year, product_name, COALESCE(SUM(v), 0) AS revenue FROM ul
         WHERE product_name IS NOT NULL GROUP BY year, product_name),
best AS (SELECT year, product_name FROM (
           SELECT year, product_name, ROW_NUMBER() OVER (PARTITION BY year ORDER BY revenue DESC, product_name) AS r
           FROM prod) WHERE r = 1)
SELECT CAST(u.year AS INTEGER) AS year, COALESCE(SUM(u.v), 0) AS revenue,
       COALESCE(AVG(u.v), 0) AS avg_line_value, COUNT(DISTINCT u.customer) AS unique_customers,
       COALESCE(MIN(b.product_name), 'Aucun') AS top_product
FROM ul u LEFT JOIN best b ON b.year = u.year
GROUP BY u.year
