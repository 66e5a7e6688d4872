WITH daily AS (
    SELECT *, updated_at::DATE AS valid_from, [postcode_area, age_band, gender, acquisition_channel] AS attributes
    FROM {{located_records}}
    QUALIFY row_number() OVER (PARTITION BY customer_id, valid_from ORDER BY updated_at DESC, record_id DESC) = 1
), opening AS (
    SELECT * FROM daily
    QUALIFY attributes IS DISTINCT FROM lag(attributes) OVER (PARTITION BY customer_id ORDER BY valid_from)
)
SELECT customer_key, customer_id, row_number() OVER w::INT AS version_no, postcode_area, age_band, gender,
       acquisition_channel, geo_region, valid_from, lead(valid_from, 1, DATE '9999-12-31') OVER w AS valid_to,
       lead(valid_from) OVER w IS NULL AS is_current
FROM opening WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from)
