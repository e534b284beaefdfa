WITH d AS (SELECT DISTINCT CAST(order_date AS DATE) AS date FROM order_headers
           WHERE order_date IS NOT NULL)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY date) AS BIGINT) AS time_key, date,
       CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(day(date) AS INTEGER) AS day
FROM d
