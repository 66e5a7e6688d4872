SELECT customer_key, customer_id, postcode_area, age_band, gender, acquisition_channel,
       first_purchase_date::DATE AS first_purchase_date, geo_region,
       DATE '2024-09-01' AS valid_from, DATE '9999-12-31' AS valid_to, true AS is_current
FROM {{located_records}}
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, record_id DESC) = 1
