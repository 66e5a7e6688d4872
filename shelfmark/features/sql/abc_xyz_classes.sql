WITH sold AS (
    SELECT stock_code, date_trunc('week', invoice_date) AS week, sum(quantity) AS units,
           sum(quantity * coalesce(unit_price_gbp, 0)) AS revenue
    FROM invoice_lines WHERE stock_code IS NOT NULL AND quantity > 0 GROUP BY ALL
), skus AS (
    SELECT stock_code, sum(revenue)::DECIMAL(18, 2) AS revenue_gbp FROM sold GROUP BY ALL
), shares AS (
    SELECT *, (100 * sum(revenue_gbp) OVER (ORDER BY revenue_gbp DESC, stock_code))::HUGEINT
              / nullif(100 * sum(revenue_gbp) OVER (), 0)::HUGEINT AS cumulative_share
    FROM skus
), variation AS (
    SELECT stock_code, stddev_samp(coalesce(units, 0)) / nullif(avg(coalesce(units, 0)), 0) AS weekly_cv
    FROM (SELECT stock_code, week FROM skus, (SELECT DISTINCT week FROM sold WHERE week IS NOT NULL))
    LEFT JOIN sold USING (stock_code, week)
    GROUP BY stock_code
)
SELECT shares.*,
       CASE WHEN cumulative_share <= 0.2 THEN 'A' WHEN cumulative_share <= 0.5 THEN 'B'
            WHEN cumulative_share > 0.5 THEN 'C' END AS abc_class,
       weekly_cv, CASE WHEN round(weekly_cv, 12) < 0.5 THEN 'X' WHEN round(weekly_cv, 12) < 1 THEN 'Y' ELSE 'Z' END AS xyz_class
FROM shares LEFT JOIN variation USING (stock_code)
