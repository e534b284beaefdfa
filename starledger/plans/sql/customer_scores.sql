WITH bought AS (
  SELECT h.customer_code, any_value(c.company_name) AS company_name, MAX(CAST(h.order_date AS DATE)) AS last,
         COUNT(DISTINCT l.order_id) AS orders,
         COALESCE(SUM(CAST(l.unit_price * l.quantity AS DECIMAL(28, 4)) * (1 - l.discount)), 0) AS amount
  FROM order_lines l JOIN order_headers h ON h.order_id = l.order_id
  JOIN customer_master c ON c.customer_code = h.customer_code
  WHERE h.order_date IS NOT NULL GROUP BY h.customer_code
)
SELECT customer_code, company_name,
       CAST(date_diff('day', last, MAX(last) OVER ()) AS INTEGER) AS days_since_last,
       orders, CAST(amount AS DOUBLE) AS revenue,
       CAST(1 + 5 * (RANK() OVER (ORDER BY last) - 1) // COUNT(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (RANK() OVER (ORDER BY orders) - 1) // COUNT(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (RANK() OVER (ORDER BY amount) - 1) // COUNT(*) OVER () AS INTEGER) AS revenue_score
FROM bought
