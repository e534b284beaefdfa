SELECT CAST(ROW_NUMBER() OVER (ORDER BY customer_code) AS BIGINT) AS customer_key,
       customer_code AS customer_id, company_name, contact_name, country, city, region
FROM customer_master
