WITH folded AS (
  SELECT lower(trim(customer_code, ' ')) AS folded, MIN(customer_code) AS code, COUNT(DISTINCT customer_code) AS codes
  FROM customer_master GROUP BY 1
),
headers AS (
  SELECT h.order_id, h.order_date,
         CASE WHEN h.customer_code IN (SELECT customer_code FROM customer_master) THEN h.customer_code
              WHEN f.codes = 1 THEN f.code END AS customer_code
  FROM order_headers h LEFT JOIN folded f ON f.folded = lower(trim(h.customer_code, ' '))
),
numbered AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id, product_id, unit_price, quantity, discount) AS copy
  FROM order_lines
)
SELECT l.order_id, l.product_id, l.unit_price, l.quantity, l.discount, h.customer_code,
       NULLIF(concat_ws(',',
         CASE WHEN l.unit_price IS NULL OR l.quantity IS NULL OR l.discount IS NULL THEN 'missing_value' END,
         CASE WHEN h.order_id IS NULL THEN 'unknown_order' END,
         CASE WHEN h.order_id IS NOT NULL AND h.order_date IS NULL THEN 'no_date' END,
         CASE WHEN h.order_id IS NOT NULL AND h.customer_code IS NULL THEN 'no_customer' END,
         CASE WHEN l.product_id NOT IN (SELECT product_id FROM product_master) THEN 'unknown_product' END,
         CASE WHEN l.copy > 1 THEN 'repeat' END), '') AS problems
FROM numbered l LEFT JOIN headers h ON h.order_id = l.order_id
