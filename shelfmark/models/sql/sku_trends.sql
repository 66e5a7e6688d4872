WITH latest AS (
    SELECT * FROM {{trend_slopes}} JOIN {{rolling_demand}} USING (stock_code, week_start)
    QUALIFY week_start = max(week_start) OVER (PARTITION BY stock_code)
), selling AS (
    SELECT stock_code, list_avg(list(units_sold ORDER BY week_start DESC)[:4]) AS recent_4w_avg,
           avg(units_sold) AS baseline_mean, coalesce(stddev_samp(units_sold), 0) AS baseline_std, category_l1
    FROM {{weekly_history}} WHERE units_sold > 0 GROUP BY stock_code, category_l1
)
SELECT stock_code, week_start, quantity, trend_slope, relative_trend_slope, rolling_28d_units, rolling_28d_cv,
       recent_4w_avg, baseline_mean, baseline_std, category_l1,
       coalesce((recent_4w_avg - baseline_mean) / nullif(baseline_std, 0), 0) AS z_score_recent_sales,
       CASE WHEN relative_trend_slope >= 0.02 AND round(z_score_recent_sales, 10) >= 1.5 THEN 'accelerating'
            WHEN relative_trend_slope >= 0.01 THEN 'growing'
            WHEN relative_trend_slope <= -0.01 THEN 'declining' ELSE 'stable' END AS trend_label
FROM latest LEFT JOIN selling USING (stock_code)
