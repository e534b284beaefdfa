WITH um AS (
  SELECT year_month, CAST(COALESCE(SUM(revenue), 0) AS DOUBLE) AS revenue FROM (
    SELECT CAST(date_trunc('month', h.order_date) AS DATE) AS year_month,
           CAST(l.unit_price * l.quantity * (1 - l.discount) AS DOUBLE) AS revenue
    FROM order_lines l JOIN order_headers h ON h.order_id = l.order_id
    UNION ALL
    SELECT CAST(date_trunc('month', o.order_date) AS DATE),
           l.unit_price * l.quantity * (1 - l.discount)
    FROM bo_order_lines l JOIN bo_orders o ON o.order_id = l.order_id)
  WHERE year_month IS NOT NULL GROUP BY year_month
),
grid AS (
  SELECT CAST(unnest(generate_series(MIN(year_month), MAX(year_month), INTERVAL 1 MONTH)) AS DATE)
         AS year_month, MIN(year_month) AS first_month
  FROM um HAVING COUNT(*) > 0
),
filled AS (
  SELECT g.year_month, CAST(date_diff('month', g.first_month, g.year_month) AS INTEGER) AS period,
         COALESCE(m.revenue, 0) AS revenue
  FROM grid g LEFT JOIN um m ON m.year_month = g.year_month
),
trend AS (
  SELECT COALESCE(regr_slope(revenue, period), 0) AS slope,
         COALESCE(regr_intercept(revenue, period), AVG(revenue)) AS intercept,
         COUNT(*) AS n, MAX(year_month) AS last_month
  FROM filled
)
SELECT CAST(last_month + h * INTERVAL 1 MONTH AS DATE) AS year_month,
       GREATEST(slope * (n - 1 + h) + intercept, 0) AS forecast
FROM trend, range(1, 13) t(h) WHERE n > 0
