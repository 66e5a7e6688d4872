-- Rounding a sine and adding 0 turns noise such as -2e-16 into a plain zero.
SELECT invoice_no, line_no, invoice_date, year(invoice_date)::INT AS year, month(invoice_date)::INT AS month,
       quarter(invoice_date)::INT AS quarter, week(invoice_date)::INT AS week_of_year,
       isodow(invoice_date)::INT - 1 AS day_of_week, (day_of_week >= 5)::INT AS is_weekend,
       (month = 12)::INT AS is_december, (month = 1)::INT AS is_january,
       ['Winter', 'Spring', 'Summer', 'Autumn'][month % 12 // 3 + 1] AS season,
       if(month < 11, -1, greatest(0, floor((epoch(make_date(year, 12, 25)) - epoch(invoice_date)) / 86400)))::INT
           AS days_to_christmas,
       if(month >= 4, year, year - 1) AS fiscal_year, [4, 1, 2, 3][quarter] AS fiscal_quarter,
       round(sin(2 * pi() * month / 12), 14) + 0 AS month_sin, round(cos(2 * pi() * month / 12), 14) + 0 AS month_cos,
       round(sin(2 * pi() * week_of_year / 52), 14) + 0 AS week_sin, round(cos(2 * pi() * week_of_year / 52), 14) + 0 AS week_cos
FROM invoice_lines WHERE invoice_date IS NOT NULL
