-- Each recent buyer's churn label and the rule that set it. The random hold-out is tested apart.
WITH candidates AS (
    SELECT customer_id, is_active IS NOT TRUE AS by_flag,
           recency_days >= quantile_cont(recency_days, 0.75) OVER () OR purchase_frequency_trend = 'declining' AS by_trend,
           recency_days > median(recency_days) OVER () AS by_median
    FROM {{customer_feature_store}}
), ruled AS (
    SELECT *, CASE WHEN least(sum(by_flag::INT) OVER (), sum(1 - by_flag::INT) OVER ()) >= 10 THEN 'crm_flag'
                   WHEN count(DISTINCT by_trend) OVER () = 2 THEN 'recency_or_trend' ELSE 'recency_median' END AS label_rule
    FROM candidates
)
SELECT customer_id,
       CASE label_rule WHEN 'crm_flag' THEN by_flag WHEN 'recency_or_trend' THEN by_trend ELSE by_median END AS churned,
       label_rule
FROM ruled
