WITH u AS (
  SELECT 'A' AS source_system, p.product_id, p.product_name, c.category_name,
         CAST(p.unit_price AS DOUBLE) AS list_price
  FROM product_master p LEFT JOIN product_categories c ON c.category_id = p.category_id
  UNION ALL
  SELECT 'B', id, product_name, category, list_price FROM bo_products
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY source_system, product_id) AS BIGINT) AS product_key,
       source_system, product_id, product_name, category_name, list_price
FROM u
