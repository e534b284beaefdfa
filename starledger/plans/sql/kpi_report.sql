WITH st AS (
  SELECT l.order_id, l.product_id, h.customer_code, cm.company_name, p.product_name,
         year(h.order_date) AS year, l.discount,
         l.unit_price * l.quantity * (1 - l.discount) AS amount
  FROM order_lines l
  JOIN order_headers h ON h.order_id = l.order_id AND h.order_date IS NOT NULL
  JOIN customer_master cm ON cm.customer_code = h.customer_code
  JOIN product_master p ON p.product_id = l.product_id
),
cust AS (SELECT company_name, SUM(amount) AS revenue FROM st GROUP BY company_name),
agg AS (SELECT COALESCE(SUM(amount), 0) AS total,
               CAST(SUM(discount) AS DOUBLE) / NULLIF(COUNT(discount), 0) * 100 AS disc FROM st)
SELECT 1 AS position, 'CA total' AS metric, format('{:,.2f}', CAST(round(total, 2) AS DOUBLE)) || ' $' AS value FROM agg
UNION ALL
SELECT 2, 'Meilleur client', (SELECT company_name FROM cust ORDER BY revenue DESC, company_name LIMIT 1)
UNION ALL
SELECT 3, 'Remise moyenne', format('{:.2f}', round(disc, 2)) || ' %' FROM agg
