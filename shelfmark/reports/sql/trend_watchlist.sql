SELECT row_number() OVER (ORDER BY round(relative_trend_slope, 9) DESC NULLS LAST, round(z_score_recent_sales, 9) DESC,
                                   stock_code)::INT AS trend_rank,
       stock_code, category_l1, relative_trend_slope, z_score_recent_sales, trend_label,
       count(*) FILTER (trend_label = 'accelerating') OVER () AS accelerating_count,
       count(*) FILTER (trend_label = 'growing') OVER () AS growing_count,
       count(*) FILTER (trend_label = 'stable') OVER () AS stable_count,
       count(*) FILTER (trend_label = 'declining') OVER () AS declining_count,
       count(*) FILTER (round(z_score_recent_sales, 10) >= 1.5) OVER () AS spike_count
FROM {{sku_trends}} QUALIFY trend_rank <= 50
