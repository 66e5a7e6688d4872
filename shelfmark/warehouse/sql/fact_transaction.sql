SELECT row_id,
       md5(invoice_no || '-' || stock_code || '-' || strftime(e.invoice_date, '%Y-%m-%d %H:%M:%S')) AS transaction_key,
       invoice_no AS order_id, e.invoice_date::DATE AS invoice_date, strftime(e.invoice_date, '%Y%m%d') AS date_key,
       md5('extract-' || stock_code) AS product_key,
       if(customer_id IN (SELECT customer_id FROM crm_customers), md5(customer_id), 'UNKNOWN') AS customer_key,
       if(country = 'United Kingdom', 1, 2) AS channel_key, quantity, price::DECIMAL(18, 2) AS unit_price_gbp,
       (quantity * price)::DECIMAL(18, 2) AS gross_sales_gbp,
       (quantity * price * 0.45)::DECIMAL(18, 2) AS gross_margin_estimate_gbp, country AS customer_country
FROM {{ingest_retail_extract}} e
WHERE quantity > 0 AND price > 0
