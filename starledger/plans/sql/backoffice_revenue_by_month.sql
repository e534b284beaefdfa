SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS year_month,
       COUNT(*) AS lines, COUNT(DISTINCT l.order_id) AS orders,
       COUNT(DISTINCT o.customer_id) AS customers,
       COALESCE(SUM(l.unit_price * l.quantity * (1 - l.discount)), 0) AS revenue
FROM bo_order_lines l JOIN bo_orders o ON o.order_id = l.order_id
WHERE o.order_date IS NOT NULL
GROUP BY 1
