-- Net units of each SKU in each week in which it has a line.
SELECT stock_code, date_trunc('week', invoice_date)::DATE AS week_start, coalesce(sum(quantity), 0)::BIGINT AS quantity
FROM invoice_lines WHERE stock_code IS NOT NULL AND invoice_date IS NOT NULL
GROUP BY ALL
