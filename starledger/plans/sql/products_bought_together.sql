WITH held AS (
  SELECT DISTINCT order_id, product_id FROM order_lines
  WHERE product_id IN (SELECT product_id FROM product_master)
),
pairs AS (
  SELECT a.product_id, b.product_id AS companion_id, COUNT(*) AS orders_together
  FROM held a JOIN held b ON b.order_id = a.order_id AND b.product_id <> a.product_id GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY orders_together DESC, companion_id) AS rank FROM pairs
)
SELECT r.product_id, CAST(rank AS INTEGER) AS rank, companion_id, p.product_name AS companion_name, orders_together,
       orders_together / (SELECT COUNT(*) FROM held h WHERE h.product_id = r.product_id) AS share
FROM ranked r JOIN product_master p ON p.product_id = companion_id WHERE rank <= 5
