SELECT lower(location) AS location, month::DATE AS month_start, last_day(month) AS month_end
FROM weather_feeds, generate_series(DATE '2020-01-01', DATE '2024-08-01', INTERVAL 1 MONTH) m(month)
EXCEPT
SELECT location, date_trunc('month', weather_date)::DATE, last_day(weather_date) FROM {{ingest_weather}}
