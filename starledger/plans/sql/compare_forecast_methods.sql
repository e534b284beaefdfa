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
  SELECT category_name, year_month, SUM(amount) AS revenue FROM sv
  WHERE category_name IS NOT NULL AND year_month IS NOT NULL GROUP BY category_name, year_month
),
bounds AS (
  SELECT category_name, MIN(year_month) AS first_month, MAX(year_month) AS last_month
  FROM monthly GROUP BY category_name
),
grid AS (
  SELECT category_name, first_month,
         CAST(unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH)) AS DATE) AS year_month
  FROM bounds
),
filled AS (
  SELECT g.category_name, g.year_month,
         CAST(date_diff('month', g.first_month, g.year_month) AS INTEGER) AS period,
         CAST(COALESCE(m.revenue, 0) AS DOUBLE) AS revenue
  FROM grid g LEFT JOIN monthly m ON m.category_name = g.category_name AND m.year_month = g.year_month
),
grown AS (
  SELECT *, COALESCE(revenue / NULLIF(LAG(revenue) OVER (PARTITION BY category_name ORDER BY year_month), 0) - 1, 0)
         AS growth
  FROM filled
),
fits AS (
  SELECT c.category_name, c.period, c.revenue AS last_revenue, COUNT(*) AS n, AVG(p.growth) AS g,
         regr_slope(p.revenue, p.period) AS slope, regr_intercept(p.revenue, p.period) AS intercept
  FROM grown c JOIN grown p ON p.category_name = c.category_name AND p.period <= c.period
  WHERE c.period >= 11 GROUP BY ALL
),
past AS (
  SELECT f.*, a.period - f.period AS months_ahead, a.revenue AS actual
  FROM fits f JOIN filled a ON a.category_name = f.category_name AND a.period BETWEEN f.period + 1 AND f.period + 12
),
both_methods AS (
  SELECT category_name, 'linear' AS method, months_ahead, actual,
         GREATEST(slope * (n - 1 + months_ahead) + intercept, 0) AS forecast FROM past
  UNION ALL
  SELECT category_name, 'growth', months_ahead, actual, GREATEST(last_revenue * pow(1 + g, months_ahead), 0) FROM past
)
SELECT category_name, method, months_ahead, COUNT(*) AS forecasts, AVG(abs(forecast - actual)) AS mean_abs_error
FROM both_methods GROUP BY category_name, method, months_ahead
