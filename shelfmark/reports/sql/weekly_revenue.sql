WITH weeks AS (
    SELECT date_trunc('week', invoice_date)::DATE AS week_start, coalesce(sum(net_revenue_gbp), 0)::DECIMAL(18, 2) AS revenue_gbp
    FROM invoice_lines WHERE invoice_date IS NOT NULL AND quantity > 0 GROUP BY ALL
)
SELECT *, coalesce(100 * (revenue_gbp / nullif(arg_min(revenue_gbp, week_start) OVER (), 0) - 1), 0) AS change_since_first_pct,
       row_number() OVER (ORDER BY revenue_gbp DESC, week_start) = 1 AS is_peak,
       row_number() OVER (ORDER BY revenue_gbp, week_start) = 1 AS is_trough
FROM weeks
