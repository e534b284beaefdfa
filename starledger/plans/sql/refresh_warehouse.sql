SELECT 'dim_customer' AS table_name, COUNT(*) AS row_count FROM customer_master
UNION ALL SELECT 'dim_product', COUNT(*) FROM product_master
UNION ALL SELECT 'dim_employee', COUNT(*) FROM staff
UNION ALL SELECT 'dim_shipper', COUNT(*) FROM carriers
UNION ALL SELECT 'dim_category', COUNT(*) FROM product_categories
UNION ALL SELECT 'dim_time', COUNT(DISTINCT CAST(order_date AS DATE)) FROM order_headers
UNION ALL SELECT 'fact_order', COUNT(*) FROM order_lines
