SELECT customer_id, sha256(email) AS email_hash, postcode_area, age_band, gender, acquisition_channel,
       first_purchase_date::DATE AS first_purchase_date, last_purchase_date::DATE AS last_purchase_date,
       customer_lifetime_value_gbp, total_orders, is_active, preferred_category,
       CASE WHEN customer_lifetime_value_gbp >= 350 THEN 'Platinum' WHEN customer_lifetime_value_gbp >= 150 THEN 'Gold'
            WHEN customer_lifetime_value_gbp >= 50 THEN 'Silver' WHEN customer_lifetime_value_gbp < 50 THEN 'Bronze'
            END AS loyalty_tier,
       coalesce(DATE '2024-09-01' - last_purchase_date::DATE <= 180, false) AS bought_recently
FROM crm_customers
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, record_id DESC) = 1
