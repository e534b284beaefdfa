WITH a AS (
  SELECT category_name, ROW_NUMBER() OVER (ORDER BY category_id) AS k FROM product_categories
),
b AS (
  SELECT DISTINCT category AS category_name FROM bo_products
  WHERE category IS NOT NULL AND category NOT IN (SELECT category_name FROM product_categories)
),
bk AS (
  SELECT category_name,
         (SELECT COUNT(*) FROM product_categories) + ROW_NUMBER() OVER (ORDER BY category_name) AS k
  FROM b
)
SELECT CAST(MIN(k) AS BIGINT) AS category_key, category_name
FROM (SELECT category_name, k FROM a UNION ALL SELECT category_name, k FROM bk)
GROUP BY category_name
