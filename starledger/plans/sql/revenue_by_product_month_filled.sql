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
monthly AS (
  SELECT product_name, year_month, SUM(amount) AS revenue FROM sv
  WHERE product_name IS NOT NULL AND year_month IS NOT NULL GROUP BY product_name, year_month
),
bounds AS (
  SELECT product_name, MIN(year_month) AS first_month, MAX(year_month) AS last_month
  FROM monthly GROUP BY product_name
),
grid AS (
  SELECT product_name, first_month,
         CAST(unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH)) AS DATE) AS year_month
  FROM bounds
),
filled AS (
  SELECT g.product_name, g.year_month,
         CAST(date_diff('month', g.first_month, g.year_month) AS INTEGER) AS period,
         CAST(COALESCE(m.revenue, 0) AS DOUBLE) AS revenue
  FROM grid g LEFT JOIN monthly m ON m.product_name = g.product_name AND m.year_month = g.year_month
)
SELECT product_name, year_month, period, revenue FROM filled
