WITH cells AS (
    SELECT month::INT AS month, strftime(make_date(2024, month, 1), '%b') AS month_name, category,
           coalesce(sum(net_revenue_gbp) FILTER (month(invoice_date) = month), 0)::DECIMAL(18, 2) AS revenue_gbp
    FROM invoice_lines, generate_series(1, 12) m(month)
    WHERE invoice_date IS NOT NULL AND category IS NOT NULL AND quantity > 0 GROUP BY m.month, category
)
SELECT *, month = (SELECT month FROM cells GROUP BY month ORDER BY sum(revenue_gbp) DESC, month LIMIT 1) AS is_strongest_month
FROM cells
