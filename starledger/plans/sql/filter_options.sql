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
opts AS (
  SELECT DISTINCT 'year' AS field, CAST(year AS VARCHAR) AS value, year AS num FROM sv WHERE year IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'category', category_name, NULL FROM sv WHERE category_name IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'product', product_name, NULL FROM sv WHERE product_name IS NOT NULL
)
SELECT field, value, CAST(ROW_NUMBER() OVER (PARTITION BY field ORDER BY num, value) AS INTEGER) AS position
FROM opts
