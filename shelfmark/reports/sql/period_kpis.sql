WITH lines AS (
    SELECT *, date_trunc(unit, invoice_date)::DATE AS period_start, coalesce(net_revenue_gbp, 0) AS revenue
    FROM invoice_lines,
         (VALUES ('daily', 'day', INTERVAL 1 DAY, INTERVAL 364 DAY), ('weekly', 'week', INTERVAL 7 DAY, INTERVAL 364 DAY),
                 ('monthly', 'month', INTERVAL 1 MONTH, INTERVAL 12 MONTH)) kinds(period_type, unit, step, year_step)
    WHERE invoice_date IS NOT NULL AND quantity > 0
), periods AS (
    SELECT period_type, period_start, step, year_step, sum(revenue)::DECIMAL(18, 2) AS total_revenue_gbp,
           sum(quantity)::BIGINT AS units_sold, count(DISTINCT invoice_no) AS order_count,
           (round(100 * sum(revenue) / order_count) / 100)::DECIMAL(18, 2) AS avg_order_value_gbp,
           coalesce(round(1000000 * sum(gross_margin_gbp) / nullif(100 * sum(revenue), 0)) / 100, 0)::DECIMAL(18, 2)
               AS gross_margin_pct
    FROM lines GROUP BY period_type, period_start, step, year_step
), categories AS (
    SELECT period_type, period_start, list(category ORDER BY revenue DESC, category)[:5] AS top_categories
    FROM (SELECT period_type, period_start, category, sum(revenue) AS revenue FROM lines GROUP BY ALL)
    WHERE category IS NOT NULL GROUP BY period_type, period_start
), channels AS (
    SELECT period_type, period_start, list(channel ORDER BY revenue DESC, channel) AS top_channels
    FROM (SELECT period_type, period_start, channel, sum(revenue) AS revenue FROM lines GROUP BY ALL)
    WHERE channel IS NOT NULL GROUP BY period_type, period_start
)
SELECT p.* EXCLUDE (step, year_step),
       (p.total_revenue_gbp - b.total_revenue_gbp) / nullif(b.total_revenue_gbp, 0) AS revenue_change,
       (p.total_revenue_gbp - y.total_revenue_gbp) / nullif(y.total_revenue_gbp, 0) AS revenue_yoy_change,
       coalesce(top_categories, []) AS top_categories, coalesce(top_channels, []) AS top_channels
FROM periods p
LEFT JOIN categories USING (period_type, period_start)
LEFT JOIN channels USING (period_type, period_start)
LEFT JOIN periods b ON b.period_type = p.period_type AND b.period_start = p.period_start - p.step
LEFT JOIN periods y ON y.period_type = p.period_type AND y.period_start = p.period_start - p.year_step
