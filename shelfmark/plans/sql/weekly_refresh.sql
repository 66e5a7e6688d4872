WITH daily AS {{daily_refresh}},
added(output_name, row_count) AS (
    SELECT unnest(['demand_forecast', 'forecast_backtest']), unnest([8 * count(*), count(*)])
    FROM (SELECT stock_code FROM {{weekly_history}} GROUP BY stock_code HAVING count(*) >= 9)
    UNION ALL SELECT 'customer_segments', count(*) FROM {{customer_rfm}}
    UNION ALL SELECT 'baseline_profile', count(*) FROM {{baseline_profile}}
)
SELECT * FROM daily
UNION ALL
SELECT *, (SELECT min(data_quality_status) FROM daily), 'completed' FROM added
