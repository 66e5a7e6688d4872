-- The inputs of the sales anomaly score.
WITH sold AS (
    SELECT channel, country, invoice_date::DATE AS sale_date, sum(net_revenue_gbp) AS revenue FROM invoice_lines
    WHERE invoice_date IS NOT NULL AND channel IS NOT NULL AND country IS NOT NULL AND quantity > 0 GROUP BY ALL
), spine AS (
    SELECT channel, country,
           unnest(generate_series(min(sale_date), (SELECT max(sale_date) FROM sold), INTERVAL 1 DAY))::DATE AS sale_date
    FROM sold GROUP BY channel, country
), days AS (
    SELECT channel, country, sale_date, coalesce(revenue, 0)::DECIMAL(18, 2) AS revenue_gbp
    FROM spine LEFT JOIN sold USING (channel, country, sale_date)
)
SELECT *, coalesce(revenue_gbp / nullif(avg(revenue_gbp) OVER same_weekday, 0), 0) AS weekday_ratio,
       coalesce(revenue_gbp / nullif(avg(revenue_gbp) OVER (PARTITION BY country, sale_date), 0), 0) AS country_index,
       coalesce(stddev_samp(revenue_gbp) OVER last_7 / nullif(avg(revenue_gbp) OVER last_7, 0), 0) AS cv_7d,
       coalesce(stddev_samp(revenue_gbp) OVER last_28 / nullif(avg(revenue_gbp) OVER last_28, 0), 0) AS cv_28d
FROM days
WINDOW same_weekday AS (PARTITION BY channel, country, dayofweek(sale_date)),
       last_7 AS (PARTITION BY channel, country ORDER BY sale_date ROWS 6 PRECEDING),
       last_28 AS (PARTITION BY channel, country ORDER BY sale_date ROWS 27 PRECEDING)
