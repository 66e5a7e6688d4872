WITH exact AS (
    SELECT location, weather_date, weather_code,
           try_cast(temp_max_c::VARCHAR AS DECIMAL(30, 18)) AS high,
           try_cast(temp_min_c::VARCHAR AS DECIMAL(30, 18)) AS low,
           try_cast(precipitation_mm::VARCHAR AS DECIMAL(30, 18)) AS rain, (high + low) * 0.5 AS middle
    FROM {{ingest_weather}}
), codes(first_code, last_code, description) AS (
    VALUES (0, 0, 'Clear sky'), (1, 3, 'Partly cloudy'), (51, 67, 'Rainy'), (71, 77, 'Snow'),
           (80, 82, 'Rain showers'), (95, 99, 'Thunderstorm')
)
SELECT md5(weather_date || '-' || location) AS weather_key, weather_date, strftime(weather_date, '%Y%m%d') AS date_key,
       location, round(high, 1)::DOUBLE AS temp_max_c, round(low, 1)::DOUBLE AS temp_min_c,
       round(middle, 1)::DOUBLE AS temp_avg_c, round(rain, 2)::DOUBLE AS precipitation_mm, weather_code,
       coalesce(description, 'Overcast') AS weather_description, high >= 20 AS is_warm_day, rain > 5 AS is_rainy_day,
       if(middle > 18, 0, 18 - middle)::DOUBLE AS heating_degree_days,
       if(middle < 22, 0, middle - 22)::DOUBLE AS cooling_degree_days
FROM exact LEFT JOIN codes ON weather_code BETWEEN first_code AND last_code
