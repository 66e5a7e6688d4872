WITH amounts AS (
    SELECT dimension, member, measure, date_trunc('week', invoice_date)::DATE AS week_start,
           date_trunc('month', invoice_date)::DATE AS month, coalesce(amount, 0) AS amount
    FROM invoice_lines,
         LATERAL (VALUES ('category', category), ('channel', channel), ('brand', brand)) d(dimension, member),
         LATERAL (VALUES ('quantity', quantity), ('net_revenue_gbp', net_revenue_gbp)) m(measure, amount)
    WHERE invoice_date IS NOT NULL AND member IS NOT NULL
), months AS (
    SELECT dimension, member, measure, month, sum(amount)::DOUBLE AS month_total FROM amounts GROUP BY ALL
), changes AS (
    SELECT *, month_total / nullif(lag(month_total) OVER by_month, 0) - 1 AS mom_change,
           month_total / nullif(max(month_total) OVER (
               by_month RANGE BETWEEN INTERVAL 1 YEAR PRECEDING AND INTERVAL 1 YEAR PRECEDING), 0) - 1 AS yoy_change
    FROM months WINDOW by_month AS (PARTITION BY dimension, member, measure ORDER BY month)
), weeks AS (
    SELECT dimension, member, measure, week_start, date_trunc('month', week_start)::DATE AS month, sum(amount) AS y,
           row_number() OVER (PARTITION BY dimension, member, measure ORDER BY week_start) AS x
    FROM amounts GROUP BY dimension, member, measure, week_start
)
SELECT dimension, member, measure, week_start, y::DECIMAL(24, 2) AS week_total,
       (sum(y) OVER last_4)::DECIMAL(24, 2) AS rolling_28d_total, (sum(y) OVER last_13)::DECIMAL(24, 2) AS rolling_90d_total,
       coalesce(stddev_samp(y) OVER last_4, 0) / nullif(avg(y) OVER last_4, 0) AS rolling_28d_cv,
       CASE WHEN x >= 3 THEN regr_slope(y, x) OVER last_13 END AS trend_slope,
       coalesce(trend_slope / nullif(avg(y) OVER last_13, 0), trend_slope * 0) AS relative_trend_slope,
       mom_change, yoy_change,
       10 * count(nullif(y, 0)) OVER (PARTITION BY dimension, member, measure)
           <= 4 * count(DISTINCT week_start) OVER (PARTITION BY dimension) AS is_sparse
FROM weeks LEFT JOIN changes USING (dimension, member, measure, month)
WINDOW last_4 AS (PARTITION BY dimension, member, measure ORDER BY week_start ROWS 3 PRECEDING),
       last_13 AS (PARTITION BY dimension, member, measure ORDER BY week_start ROWS 12 PRECEDING)
