WITH bought AS (
  SELECT h.customer_code, CAST(date_trunc('month', h.order_date) AS DATE) AS month,
         l.unit_price * l.quantity * (1 - l.discount) AS amount
  FROM order_lines l JOIN order_headers h ON h.order_id = l.order_id
  JOIN customer_master c ON c.customer_code = h.customer_code WHERE h.order_date IS NOT NULL
),
cohorts AS (SELECT customer_code, MIN(month) AS cohort_month FROM bought GROUP BY customer_code),
sizes AS (SELECT cohort_month, COUNT(*) AS size FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_after,
       COUNT(DISTINCT customer_code) AS customers, COUNT(DISTINCT customer_code) / size AS retention,
       CAST(COALESCE(SUM(amount), 0) AS DOUBLE) AS revenue
FROM bought JOIN cohorts USING (customer_code) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month, size
