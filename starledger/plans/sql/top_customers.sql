WITH st AS (
  SELECT l.order_id, l.product_id, h.customer_code, cm.company_name, p.product_name,
         year(h.order_date) AS year, l.discount,
         l.unit_price * l.quantity * (1 - l.discount) AS amount
  FROM order_lines l
  JOIN order_headers h ON h.order_id = l.order_id AND h.order_date IS NOT NULL
  JOIN customer_master cm ON cm.customer_code = h.customer_code
  JOIN product_master p ON p.product_id = l.product_id
),
cust AS (SELECT company_name, COALESCE(SUM(amount), 0) AS revenue FROM st GROUP BY company_name),
ranked AS (SELECT ROW_NUMBER() OVER (ORDER BY revenue DESC, company_name) AS rank, company_name, revenue FROM cust)
SELECT CAST(rank AS INTEGER) AS rank, company_name, CAST(revenue AS DOUBLE) AS revenue
FROM ranked WHERE rank <= 10
