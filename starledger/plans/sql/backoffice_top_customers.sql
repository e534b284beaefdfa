WITH companies AS (
  SELECT c.company AS company_name, COALESCE(SUM(l.unit_price * l.quantity * (1 - l.discount)), 0) AS revenue
  FROM bo_order_lines l JOIN bo_orders o ON o.order_id = l.order_id JOIN bo_customers c ON c.id = o.customer_id
  WHERE c.company IS NOT NULL GROUP BY c.company
)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, company_name) AS INTEGER) AS rank, company_name, revenue
FROM companies ORDER BY rank LIMIT 10
