WITH u AS (
  SELECT 'A' AS source_system, customer_code AS customer_id, company_name,
         customer_code AS a, CAST(NULL AS BIGINT) AS b FROM customer_master
  UNION ALL
  SELECT 'B', CAST(id AS VARCHAR), company, NULL, id FROM bo_customers
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY source_system, a, b) AS BIGINT) AS customer_key,
       source_system, customer_id, company_name
FROM u
