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
prod AS (SELECT year, product_name, COALESCE(SUM(amount), 0) AS revenue FROM sv
         WHERE year IS NOT NULL AND product_name IS NOT NULL GROUP BY year, product_name),
ranked AS (SELECT year, ROW_NUMBER() OVER (PARTITION BY year ORDER BY revenue DESC, product_name) AS rank,
                  product_name, revenue FROM prod)
SELECT CAST(year AS INTEGER) AS year, CAST(rank AS INTEGER) AS rank, product_name,
       CAST(revenue AS DOUBLE) AS revenue
FROM ranked WHERE rank <= 10
