SELECT 'bo_contacts' AS table_name, COUNT(*) AS row_count, CAST(NULL AS VARCHAR) AS error FROM bo_contacts
UNION ALL SELECT 'bo_customers', COUNT(*), NULL FROM bo_customers
UNION ALL SELECT 'bo_order_lines', COUNT(*), NULL FROM bo_order_lines
UNION ALL SELECT 'bo_orders', COUNT(*), NULL FROM bo_orders
UNION ALL SELECT 'bo_products', COUNT(*), NULL FROM bo_products
