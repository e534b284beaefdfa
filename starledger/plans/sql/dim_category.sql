SELECT CAST(ROW_NUMBER() OVER (ORDER BY category_id) AS BIGINT) AS category_key,
       category_id, category_name
FROM product_categories
