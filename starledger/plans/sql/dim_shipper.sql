SELECT CAST(ROW_NUMBER() OVER (ORDER BY shipper_id) AS BIGINT) AS shipper_key,
       shipper_id, company_name, phone
FROM carriers
