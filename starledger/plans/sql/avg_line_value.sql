SELECT COALESCE(CAST(SUM(unit_price * quantity * (1 - discount)) AS DOUBLE)
                / NULLIF(COUNT(unit_price * quantity * (1 - discount)), 0), 0) AS avg_line_value
FROM order_lines
