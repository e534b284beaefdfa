WITH sv AS (
  SELECT l.order_id, l.product_id, h.customer_code, p.product_name, c.category_name,
         h.order_date, year(h.order_date) AS year, month(h.order_date) AS month,
         CAST(date_trunc('month', h.order_date) AS DATE) AS year_month,
         l.quantity, l.unit_price, l.discount,
         l.unit_price * l.quantity * (1 - l.discount) AS amount
  FROM order_lines l
  LEFT JOIN order_headers h ON h.order_id = l.order_id
  LEFT JOIN product_master p ON p.product_id = l.product_id
  LEFT JOIN product_categories c ON c.category_id = p.category_id
),
sl AS (SELECT * FROM sv WHERE year IS NOT NULL),
prod AS (SELECT year, product_name, COALESCE(SUM(amount), 0) AS revenue FROM sl WHERE product_name IS NOT NULL
         GROUP BY year, product_name),
best AS (SELECT year, product_name FROM (
           SELECT year, product_name, ROW_NUMBER() OVER (PARTITION BY year ORDER BY revenue DESC, product_name) AS r
           FROM prod) WHERE r = 1)
SELECT CAST(s.year AS INTEGER) AS year, CAST(COALESCE(SUM(s.amount), 0) AS DOUBLE) AS revenue,
       COALESCE(CAST(SUM(s.amount) AS DOUBLE) / NULLIF(COUNT(s.amount), 0), 0) AS avg_line_value,
       COUNT(DISTINCT cm.customer_code) AS unique_customers,
       COALESCE(MIN(b.product_name), 'Aucun') AS top_product
FROM sl s
LEFT JOIN customer_master cm ON cm.customer_code = s.customer_code
LEFT JOIN best b ON b.year = s.year
GROUP BY s.year
