WITH months AS (
    SELECT stock_code, year(invoice_date)::INT AS year, month(invoice_date)::INT AS month,
           coalesce(sum(quantity), 0)::BIGINT AS quantity
    FROM invoice_lines WHERE stock_code IS NOT NULL AND invoice_date IS NOT NULL GROUP BY ALL
)
SELECT n.*, (n.quantity - lag(n.quantity) OVER w) / nullif(lag(n.quantity) OVER w, 0) AS mom_change,
       (n.quantity - y.quantity) / nullif(y.quantity, 0) AS yoy_change
FROM months n LEFT JOIN months y ON y.stock_code = n.stock_code AND y.year = n.year - 1 AND y.month = n.month
WINDOW w AS (PARTITION BY n.stock_code ORDER BY n.year, n.month)
