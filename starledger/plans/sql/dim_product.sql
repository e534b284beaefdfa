SELECT CAST(ROW_NUMBER() OVER (ORDER BY product_id) AS BIGINT) AS product_key,
       product_id, product_name, supplier_id, category_id, unit_price AS list_price
FROM product_master
