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
prod AS (SELECT product_name, COALESCE(SUM(amount), 0) AS revenue FROM sv
         WHERE product_name IS NOT NULL GROUP BY product_name),
best AS (SELECT product_name, revenue FROM prod ORDER BY revenue DESC, product_name LIMIT 1)
SELECT COALESCE((SELECT product_name FROM best), 'Aucun') AS product_name,
       CAST(COALESCE((SELECT revenue FROM best), 0) AS DOUBLE) AS revenue
