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
  SELECT year_month, SUM(amount) AS revenue FROM sv
  WHERE year_month IS NOT NULL GROUP BY year_month
),
grid AS (
  SELECT CAST(unnest(generate_series(MIN(year_month), MAX(year_month), INTERVAL 1 MONTH)) AS DATE)
         AS year_month, MIN(year_month) AS first_month
  FROM monthly HAVING COUNT(*) > 0
),
filled AS (
  SELECT g.year_month, CAST(date_diff('month', g.first_month, g.year_month) AS INTEGER) AS period,
         CAST(COALESCE(m.revenue, 0) AS DOUBLE) AS revenue
  FROM grid g LEFT JOIN monthly m ON m.year_month = g.year_month
),
grown AS (
  SELECT *, COALESCE(revenue / NULLIF(LAG(revenue) OVER (PARTITION BY 1 ORDER BY year_month), 0) - 1, 0)
         AS growth
  FROM filled
),
gfit AS (
  SELECT  AVG(growth) AS g, MAX(year_month) AS last_month,
         arg_max(revenue, year_month) AS last_revenue, COUNT(*) AS n
  FROM grown 
)
SELECT CAST(last_month + h * INTERVAL 1 MONTH AS DATE) AS year_month,
       GREATEST(last_revenue * pow(1 + g, h), 0) AS forecast
FROM gfit, range(1, 13) t(h) WHERE n > 0
