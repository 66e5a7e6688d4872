WITH rates AS (
    SELECT customer_id, count(campaign_id) AS contacts, avg(open_flag::INT) AS opens, avg(click_flag::INT) AS clicks,
           avg(conversion_flag::INT) AS conversions
    FROM {{customer_rfm}} LEFT JOIN campaign_contacts USING (customer_id) GROUP BY customer_id
)
SELECT customer_id, contacts, coalesce(opens, median(opens) OVER (), 0) AS email_open_rate,
       coalesce(clicks, median(clicks) OVER (), 0) AS email_click_rate,
       coalesce(conversions, median(conversions) OVER (), 0) AS conversion_rate
FROM rates
