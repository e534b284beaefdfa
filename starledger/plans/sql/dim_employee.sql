SELECT CAST(ROW_NUMBER() OVER (ORDER BY employee_id) AS BIGINT) AS employee_key,
       employee_id, last_name, first_name, title
FROM staff
