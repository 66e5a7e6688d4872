WITH offered AS (
    SELECT campaign_id, target_segment, customer_id,
           CASE target_segment WHEN 'all' THEN true WHEN 'active' THEN is_active
                               WHEN 'Gold+' THEN loyalty_tier IN ('Gold', 'Platinum')
                               ELSE preferred_category = target_segment END IS TRUE AS selected
    FROM (SELECT DISTINCT campaign_id, target_segment FROM campaign_contacts WHERE target_segment IS NOT NULL),
         {{crm_profile}}
)
SELECT campaign_id, target_segment, customer_id, NOT bool_or(selected) OVER (PARTITION BY target_segment) AS is_fallback
FROM offered
QUALIFY selected OR is_fallback
