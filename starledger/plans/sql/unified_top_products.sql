WITH bp AS (SELECT id, MIN(product_name) AS product_name FROM bo_products GROUP BY id),
named AS (
  SELECT p.product_name, CAST(l.unit_price * l.quantity * (1 - l.discount) AS DOUBLE) AS v
  FROM order_lines l JOIN product_master p ON p.product_id = l.product_id
  UNION ALL
  SELECT bp.product_name, l.unit_price * l.quantity * (1 - l.discount)
  FROM bo_order_lines l JOIN bp ON bp.id = l.product_id
),
agg AS (SELECT product_name, COALESCE(SUM(v), 0) AS revenue FROM named
        WHERE product_name IS NOT NULL GROUP BY product_name),
ranked AS (SELECT ROW_NUMBER() OVER (ORDER BY revenue DESC, product_name) AS rank, product_name, revenue FROM agg)
SELECT CAST(rank AS INTEGER) AS rank, product_name, revenue FROM ranked WHERE rank <= 10
