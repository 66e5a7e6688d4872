WITH observed AS (
    SELECT feature, customer, (customer ->> feature)::DOUBLE AS value,
           quantile_cont(value, [0.25, 0.5, 0.75]) OVER (PARTITION BY feature) AS q
    FROM unnest(['recency_days', 'frequency', 'monetary_value', 'avg_order_value', 'days_between_orders']) f(feature)
    LEFT JOIN (SELECT to_json(t) AS customer FROM {{customer_feature_store}} t) ON true
), fenced AS (
    SELECT *, value BETWEEN q[1] - 1.5 * (q[3] - q[1]) - 1e-9 AND q[3] + 1.5 * (q[3] - q[1]) + 1e-9 AS inside FROM observed
)
SELECT feature, count(value) AS value_count, count(customer) - count(value) AS null_count, min(value) AS min_value,
       min(q[1]) AS q1, min(q[2]) AS median, min(q[3]) AS q3, max(value) AS max_value,
       min(value) FILTER (inside) AS lower_whisker, max(value) FILTER (inside) AS upper_whisker,
       count(*) FILTER (NOT inside) AS outlier_count
FROM fenced GROUP BY feature
