SELECT stock_code, week_start, quantity AS rolling_7d_units, sum(quantity) OVER four::BIGINT AS rolling_28d_units,
       sum(quantity) OVER thirteen::BIGINT AS rolling_90d_units, avg(quantity) OVER four AS rolling_28d_mean,
       coalesce(stddev_samp(quantity) OVER four, 0) AS rolling_28d_std,
       rolling_28d_std / nullif(rolling_28d_mean, 0) AS rolling_28d_cv
FROM {{net_weeks}}
WINDOW four AS (PARTITION BY stock_code ORDER BY week_start ROWS 3 PRECEDING),
       thirteen AS (PARTITION BY stock_code ORDER BY week_start ROWS 12 PRECEDING)
