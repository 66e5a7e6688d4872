SELECT * EXCLUDE (bought_recently)
FROM {{customer_rfm}} LEFT JOIN {{customer_behaviour}} USING (customer_id) LEFT JOIN {{crm_profile}} USING (customer_id)
