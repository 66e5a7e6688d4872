-- Every identified CRM record with its customer key and sales region.
SELECT md5(customer_id) AS customer_key, *,
       CASE WHEN postcode_area IN ('EC', 'WC', 'W1', 'SW1', 'SE1', 'E1') THEN 'Central London'
            WHEN postcode_area LIKE 'LS%' THEN 'Yorkshire' WHEN postcode_area LIKE 'L%' THEN 'North West'
            WHEN postcode_area LIKE 'M%' THEN 'Greater Manchester' WHEN postcode_area LIKE 'B%' THEN 'West Midlands'
            ELSE 'Other UK' END AS geo_region
FROM crm_customers WHERE customer_id IS NOT NULL
