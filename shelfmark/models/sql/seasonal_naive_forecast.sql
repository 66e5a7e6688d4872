WITH RECURSIVE steps AS (
    SELECT stock_code, 0 AS horizon_week, max(week_start) AS forecast_date,
           list({'month': month(week_start), 'units': units_sold::DOUBLE} ORDER BY week_start) AS series
    FROM {{weekly_history}} GROUP BY stock_code HAVING count(*) >= 9
    UNION ALL
    SELECT stock_code, horizon_week + 1, forecast_date + 7,
           list_append(series, {'month': month(forecast_date + 7),
                                'units': list_avg(units[-8:]) * coalesce(list_avg(alike) / nullif(list_avg(units), 0), 1)})
    FROM (SELECT *, list_transform(series, lambda week: week.units) AS units,
                 list_transform(series, lambda week: if(week.month = month(forecast_date + 7), week.units, NULL)) AS alike
          FROM steps WHERE horizon_week < 8)
)
SELECT stock_code, forecast_date, horizon_week, series[-1].units AS forecast_units FROM steps WHERE horizon_week > 0
