WITH features(name) AS (
    VALUES ('total_units_sold_12m'), ('total_revenue_12m'), ('avg_unit_price'), ('days_cover'), ('stockout_probability')
), pairs AS (
    SELECT a.name AS feature_a, b.name AS feature_b, (sku ->> a.name)::DOUBLE AS x, (sku ->> b.name)::DOUBLE AS y
    FROM features a, features b LEFT JOIN (SELECT to_json(t) AS sku FROM {{product_feature_store}} t) ON true
)
SELECT feature_a, feature_b, count(x + y) AS pair_count, coalesce(nullif(corr(x, y), 'NaN'::DOUBLE), 0) AS correlation
FROM pairs GROUP BY ALL
