SELECT 'A' AS source_system, COUNT(*) AS lines,
       CAST(COALESCE(SUM(unit_price * quantity * (1 - discount)), 0) AS DOUBLE) AS revenue
FROM order_lines
UNION ALL
SELECT 'B', COUNT(*), COALESCE(SUM(unit_price * quantity * (1 - discount)), 0) FROM bo_order_lines
