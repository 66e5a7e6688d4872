WITH sold AS (
    SELECT invoice_date::DATE AS day, category, sum(quantity) AS units FROM invoice_lines
    WHERE invoice_date IS NOT NULL AND category IS NOT NULL AND quantity > 0 GROUP BY ALL
), trading_days AS (
    SELECT weather_date AS day, coalesce(avg(is_warm_day::INT) > 0.5, false) AS is_warm,
           coalesce(avg(is_rainy_day::INT) > 0.5, false) AS is_rainy
    FROM {{fact_weather}} WHERE weather_date IN (SELECT day FROM sold) GROUP BY weather_date
), grid AS (
    SELECT category, is_warm, is_rainy, coalesce(units, 0) AS units, avg(coalesce(units, 0)) OVER (PARTITION BY category) AS usual
    FROM (SELECT * FROM trading_days, (SELECT DISTINCT category FROM sold SEMI JOIN trading_days USING (day)))
    LEFT JOIN sold USING (day, category)
)
SELECT category, is_warm, is_rainy, count(*) AS day_count, sum(units)::BIGINT AS units_sold, avg(units) AS units_per_day,
       avg(units) / min(usual) AS sales_index
FROM grid GROUP BY category, is_warm, is_rainy
