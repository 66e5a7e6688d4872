WITH used AS (
    SELECT *, avg(net_revenue_gbp) OVER () AS overall
    FROM invoice_lines WHERE invoice_date IS NOT NULL AND net_revenue_gbp IS NOT NULL
), periods AS (
    SELECT unnest(['week', 'month', 'quarter']) AS period_type,
           unnest([week(invoice_date), month(invoice_date), quarter(invoice_date)])::INT AS period_no, *
    FROM used
)
SELECT period_type, period_no, count(*) AS line_count, if(overall = 0, 1, avg(net_revenue_gbp) / overall) AS seasonality_index
FROM periods GROUP BY period_type, period_no, overall
