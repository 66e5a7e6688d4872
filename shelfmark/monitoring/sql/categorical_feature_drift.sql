-- The p-value is one minus the power series of the lower incomplete gamma function.
WITH observed AS (
    SELECT is_current, feature_name, value FROM {{drift_sides}}
    UNPIVOT (value FOR feature_name IN (rfm_segment, channel_preference, purchase_frequency_trend, preferred_season,
                                        loyalty_tier, age_band, acquisition_channel))
), cells AS (
    SELECT *, sum(a) OVER w AS n, sum(b) OVER w AS m, count(*) OVER w AS k
    FROM (SELECT feature_name, value, count(*) FILTER (NOT is_current) AS a, count(*) FILTER (is_current) AS b
          FROM observed GROUP BY ALL)
    WINDOW w AS (PARTITION BY feature_name)
), expected AS (
    SELECT *, unnest([a, b]) AS seen, unnest([n, m]) * (a + b) / (n + m) AS due FROM cells WHERE n > 0 AND m > 0
), tested AS (
    SELECT feature_name, n, m, k, sum(pow(greatest(abs(seen - due) - if(k = 2, 0.5, 0), 0), 2) / due) AS x
    FROM expected GROUP BY feature_name, n, m, k
)
SELECT feature_name, n::BIGINT AS baseline_count, m::BIGINT AS current_count, k AS categories, round(x, 4) AS drift_score,
       CASE WHEN x = 0 THEN 1
            ELSE round(1 - list_sum(list_transform(range(ceil(x)::INT + 200),
                       lambda j: exp(((k - 1) / 2 + j) * ln(x / 2) - x / 2 - lgamma((k + 1) / 2 + j)))), 6) END AS p_value,
       p_value < 0.05 AS drift_detected
FROM tested
