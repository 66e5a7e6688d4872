WITH holidays AS (
    SELECT DISTINCT holiday_date, holiday_name FROM {{ingest_bank_holidays}}
    WHERE region = 'england-and-wales' AND holiday_name IS NOT NULL
), nearby AS (
    SELECT holiday_date, holiday_name, quantity, invoice_date >= holiday_date - INTERVAL 3 DAY AS is_holiday
    FROM holidays JOIN invoice_lines ON invoice_date BETWEEN holiday_date - INTERVAL 31 DAY AND holiday_date + INTERVAL 3 DAY
), sums AS (
    SELECT holiday_date, holiday_name,
           count(quantity) FILTER (is_holiday) AS holiday_lines, count(quantity) FILTER (NOT is_holiday) AS baseline_lines,
           sum(quantity) FILTER (is_holiday) AS h, sum(quantity) FILTER (NOT is_holiday) AS b
    FROM nearby GROUP BY ALL
)
SELECT * EXCLUDE (h, b),
       (round(10000 * h / holiday_lines)::BIGINT * 0.0001)::DECIMAL(24, 4) AS avg_holiday,
       (round(10000 * b / baseline_lines)::BIGINT * 0.0001)::DECIMAL(24, 4) AS avg_baseline,
       (round(10000 * h * baseline_lines / nullif(b * holiday_lines, 0))::BIGINT * 0.0001)::DECIMAL(24, 4) AS lift_ratio
FROM sums WHERE holiday_lines > 0 AND baseline_lines > 0
