SELECT row_id, invoice_no, stock_code, description, quantity, invoice_time AS invoice_date, price,
       customer_id, country, discount_pct, ingested_at, year(invoice_time)::INT AS invoice_year
FROM {{timed_extract}}
WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL
  AND price BETWEEN 0 AND 10000 AND quantity BETWEEN -10000 AND 10000 AND invoice_time IS NOT NULL
