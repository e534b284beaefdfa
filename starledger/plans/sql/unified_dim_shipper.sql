WITH u AS (
  SELECT 'A' AS source_system, shipper_id, company_name FROM carriers
  UNION ALL
  SELECT 'B', id, company FROM bo_contacts WHERE list = 'shipper'
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY source_system, shipper_id) AS BIGINT) AS shipper_key,
       source_system, shipper_id, company_name
FROM u
