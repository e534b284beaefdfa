SELECT 'unified_dim_customer' AS table_name,
       (SELECT COUNT(*) FROM customer_master) + (SELECT COUNT(*) FROM bo_customers) AS row_count
UNION ALL SELECT 'unified_dim_product',
       (SELECT COUNT(*) FROM product_master) + (SELECT COUNT(*) FROM bo_products)
UNION ALL SELECT 'unified_dim_employee',
       (SELECT COUNT(*) FROM staff) + (SELECT COUNT(*) FROM bo_contacts WHERE list = 'employee')
UNION ALL SELECT 'unified_dim_shipper',
       (SELECT COUNT(*) FROM carriers) + (SELECT COUNT(*) FROM bo_contacts WHERE list = 'shipper')
UNION ALL SELECT 'unified_dim_category', COUNT(*) FROM (
       SELECT category_name FROM product_categories WHERE category_name IS NOT NULL
       UNION SELECT category FROM bo_products WHERE category IS NOT NULL)
UNION ALL SELECT 'unified_dim_time', COUNT(*) FROM (
       SELECT CAST(order_date AS DATE) FROM order_headers WHERE order_date IS NOT NULL
       UNION SELECT CAST(order_date AS DATE) FROM bo_orders WHERE order_date IS NOT NULL)
UNION ALL SELECT 'unified_fact',
       (SELECT COUNT(*) FROM order_lines) + (SELECT COUNT(*) FROM bo_order_lines)
