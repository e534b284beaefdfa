WITH a AS (SELECT DISTINCT CAST(order_date AS DATE) AS date FROM order_headers WHERE order_date IS NOT NULL),
b AS (SELECT DISTINCT CAST(order_date AS DATE) AS date FROM bo_orders WHERE order_date IS NOT NULL
      EXCEPT SELECT date FROM a),
ut AS (SELECT date, ROW_NUMBER() OVER (ORDER BY s, date) AS time_key
       FROM (SELECT 0 AS s, date FROM a UNION ALL SELECT 1, date FROM b))
SELECT CAST(time_key AS BIGINT) AS time_key, date, CAST(year(date) AS INTEGER) AS year,
       CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day
FROM ut
