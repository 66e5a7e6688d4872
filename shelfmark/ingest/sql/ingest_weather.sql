WITH days AS (
    SELECT lower(location) AS location, try_cast(day AS DATE) AS weather_date, landed_at, response_id, place, daily
    FROM weather_feeds, unnest(daily.time) WITH ORDINALITY d(day, place)
    WHERE weather_date::VARCHAR = day
), newest AS (
    SELECT * FROM days
    QUALIFY rank() OVER (PARTITION BY location, last_day(weather_date) ORDER BY landed_at DESC, response_id DESC) = 1
)
SELECT location, weather_date,
       nullif(daily.temperature_2m_max[place], 'NaN'::DOUBLE) AS temp_max_c,
       nullif(daily.temperature_2m_min[place], 'NaN'::DOUBLE) AS temp_min_c,
       nullif(daily.precipitation_sum[place], 'NaN'::DOUBLE) AS precipitation_mm,
       daily.weathercode[place] AS weather_code,
       ['Winter', 'Spring', 'Summer', 'Autumn'][month(weather_date) % 12 // 3 + 1] AS season
FROM newest
QUALIFY row_number() OVER (PARTITION BY location, weather_date ORDER BY place) = 1
