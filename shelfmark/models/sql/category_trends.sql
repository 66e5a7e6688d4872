SELECT category_l1, count(*) AS sku_count, avg(relative_trend_slope) AS avg_relative_trend_slope,
       avg(z_score_recent_sales) AS avg_recent_sales_z,
       CASE WHEN avg_relative_trend_slope >= 0.02 THEN 'hot' WHEN avg_relative_trend_slope <= -0.01 THEN 'cooling'
            ELSE 'steady' END AS category_label
FROM {{sku_trends}} WHERE category_l1 IS NOT NULL GROUP BY category_l1
