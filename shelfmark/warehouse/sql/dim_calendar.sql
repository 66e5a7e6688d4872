WITH holidays AS (SELECT * FROM {{ingest_bank_holidays}} WHERE region = 'england-and-wales')
SELECT strftime(d, '%Y%m%d') AS date_key, d::DATE AS full_date, year(d)::INT AS year, quarter(d)::INT AS quarter,
       month(d)::INT AS month_num, monthname(d) AS month_name, strftime(d, '%U')::INT AS week_of_year,
       date_trunc('week', d)::DATE AS week_start_date, dayofweek(d)::INT + 1 AS day_of_week, dayname(d) AS day_name,
       isodow(d) >= 6 AS is_weekend, d IN (SELECT holiday_date FROM holidays) AS is_uk_bank_holiday,
       (SELECT min(holiday_name) FROM holidays WHERE holiday_date = d) AS uk_bank_holiday_name,
       ['Winter', 'Spring', 'Summer', 'Autumn'][month(d) % 12 // 3 + 1] AS uk_season,
       (month(d) = 11 AND day(d) >= 23) OR (month(d) = 12 AND day(d) >= 20) AS is_peak_trading,
       strftime(d, '%Y-W%U') AS iso_year_week, year(d) || '-Q' || quarter(d) AS year_quarter
FROM generate_series(DATE '2010-01-01', DATE '2030-12-31', INTERVAL 1 DAY) days(d)
