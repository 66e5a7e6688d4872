WITH scored AS (SELECT *, CASE status WHEN 'PASS' THEN 1 WHEN 'WARN' THEN 0.5 ELSE 0 END::DOUBLE AS score
                FROM {{quality_standard_suite}})
SELECT table_name, max(score) FILTER (check_name = 'row_count_anomaly') AS row_count_score,
       max(score) FILTER (check_name = 'nulls') AS nulls_score,
       max(score) FILTER (check_name = 'duplicates') AS duplicates_score,
       max(score) FILTER (check_name = 'price_sanity') AS price_sanity_score,
       count(*) FILTER (score = 1) AS passed, count(*) FILTER (score = 0.5) AS warned, count(*) FILTER (score = 0) AS failed,
       100 * passed / count(*) AS pass_rate_pct, (SELECT 100 * avg((score = 1)::INT) FROM scored) AS overall_pass_rate_pct
FROM scored GROUP BY table_name
