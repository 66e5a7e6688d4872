WITH features(feature_name) AS (
    VALUES ('recency_days'), ('frequency'), ('monetary_value'), ('avg_basket_size'), ('category_breadth'), ('days_between_orders')
), observed AS (
    SELECT is_current, feature_name, (to_json(sides) ->> feature_name)::DOUBLE AS value
    FROM {{drift_sides}} sides, features WHERE value IS NOT NULL
), described AS (
    SELECT feature_name, count(value) FILTER (NOT is_current) AS n, count(value) FILTER (is_current) AS m,
           avg(value) FILTER (NOT is_current) AS baseline_mean, stddev_samp(value) FILTER (NOT is_current) AS baseline_std,
           avg(value) FILTER (is_current) AS current_mean, stddev_samp(value) FILTER (is_current) AS current_std,
           quantile_cont(value, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1]) FILTER (NOT is_current) AS deciles
    FROM features LEFT JOIN observed USING (feature_name) GROUP BY feature_name
), gaps AS (
    SELECT feature_name, abs(sum(1 - is_current::INT) OVER w / n - sum(is_current::INT) OVER w / m) AS gap
    FROM observed JOIN described USING (feature_name) WHERE n > 0 AND m > 0
    WINDOW w AS (PARTITION BY feature_name ORDER BY value)
), bins AS (
    SELECT feature_name, n, m, len(edges) - 1 AS k, edges[-1] AS top, unnest(edges[:-2]) AS low, unnest(edges[2:]) AS high
    FROM (SELECT *, list_sort(list_distinct(list_transform(deciles, lambda edge: round(edge, 9)))) AS edges FROM described)
    WHERE m > 0
), shares AS (
    SELECT bins.feature_name, (count(*) FILTER (NOT is_current) + 1e-6) / (n + 1e-6 * k) AS b,
           (count(*) FILTER (is_current) + 1e-6) / (m + 1e-6 * k) AS c
    FROM bins LEFT JOIN (SELECT * REPLACE (round(value, 9) AS value) FROM observed) o
         ON o.feature_name = bins.feature_name AND value >= low AND (value < high OR (value = high AND high = top))
    GROUP BY bins.feature_name, low, n, m, k
), tested AS (
    SELECT *, coalesce((SELECT max(gap) FROM gaps WHERE gaps.feature_name = d.feature_name), 0) AS ks_statistic,
           coalesce((SELECT round(sum((c - b) * ln(c / b)), 6) FROM shares WHERE shares.feature_name = d.feature_name), 0) AS psi
    FROM described d
)
SELECT feature_name, baseline_mean, baseline_std, current_mean, current_std, ks_statistic,
       if(ks_statistic = 0, 1, round(2 * list_sum(list_transform(range(1, 5000),
          lambda j: pow(-1, j - 1) * exp(-2 * pow(j * ks_statistic, 2) * n * m / (n + m)))), 6)) AS p_value,
       psi, greatest(ks_statistic, psi) AS drift_score, p_value < 0.05 OR psi >= 0.25 AS drift_detected
FROM tested
