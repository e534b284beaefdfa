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
)
SELECT year_month, revenue FROM um
