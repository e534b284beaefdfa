WITH u AS (
  SELECT 'A' AS source_system, employee_id, last_name, first_name, title FROM staff
  UNION ALL
  SELECT 'B', id, last_name, first_name, job_title FROM bo_contacts WHERE list = 'employee'
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY source_system, employee_id) AS BIGINT) AS employee_key,
       source_system, employee_id, last_name, first_name, title
FROM u
