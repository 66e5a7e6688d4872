WITH sold AS (
    SELECT *, date_trunc('week', invoice_date)::DATE AS week_start,
           count(category) OVER (PARTITION BY stock_code, week_start, category) AS category_lines,
           count(brand) OVER (PARTITION BY stock_code, week_start, brand) AS brand_lines
    FROM invoice_lines WHERE stock_code IS NOT NULL AND invoice_date IS NOT NULL AND quantity > 0
), weeks AS (
    SELECT stock_code, week_start, sum(quantity) AS units, avg(unit_price_gbp) AS price,
           first(category ORDER BY category_lines DESC, category) AS category,
           first(brand ORDER BY brand_lines DESC, brand) AS brand
    FROM sold GROUP BY stock_code, week_start
), votes AS (
    SELECT *, count(category) OVER (PARTITION BY stock_code, category) AS category_weeks,
           count(brand) OVER (PARTITION BY stock_code, brand) AS brand_weeks
    FROM weeks
), spine AS (
    SELECT stock_code, unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE AS week_start,
           first(category ORDER BY category_weeks DESC, category) AS category_l1,
           first(brand ORDER BY brand_weeks DESC, brand) AS brand
    FROM votes GROUP BY stock_code
)
SELECT stock_code, week_start, coalesce(units, 0)::BIGINT AS units_sold,
       coalesce(last_value(price IGNORE NULLS) OVER (PARTITION BY stock_code ORDER BY week_start),
                last_value(price IGNORE NULLS) OVER (PARTITION BY stock_code ORDER BY week_start DESC), 0) AS avg_unit_price,
       category_l1, spine.brand
FROM spine LEFT JOIN weeks USING (stock_code, week_start)
