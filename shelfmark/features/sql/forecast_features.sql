-- Rounding a sine and adding 0 turns noise such as -2e-16 into a plain zero.
SELECT stock_code, week_start, units_sold, lag(units_sold, 1) OVER w AS lag_1, lag(units_sold, 2) OVER w AS lag_2,
       lag(units_sold, 4) OVER w AS lag_4, lag(units_sold, 8) OVER w AS lag_8,
       avg(units_sold) OVER (w ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS rolling_mean_4,
       coalesce(stddev_samp(units_sold) OVER (w ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING), 0) AS rolling_std_4,
       avg(units_sold) OVER (w ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS rolling_mean_12,
       round(sin(2 * pi() * month(week_start) / 12), 14) + 0 AS month_sin,
       round(cos(2 * pi() * month(week_start) / 12), 14) + 0 AS month_cos
FROM {{weekly_history}} WINDOW w AS (PARTITION BY stock_code ORDER BY week_start)
