-- The loyalty tier follows from the lifetime value, so a null there counts twice.
WITH counted(table_name, check_name, rows_checked, rows_failed) AS (
    SELECT 'invoice_lines', unnest(['row_count_anomaly', 'nulls', 'duplicates', 'price_sanity']), count(*),
           unnest([(count(*) NOT BETWEEN 1000 AND 5000000)::INT,
                   3 * count(*) - count(stock_code) - count(invoice_date) - count(quantity),
                   count(*) - count(DISTINCT row(invoice_no, stock_code, invoice_date, quantity, unit_price_gbp)),
                   count(*) - count(*) FILTER (unit_price_gbp BETWEEN 0.01 AND 500)])
    FROM invoice_lines
    UNION ALL
    SELECT 'sku_inventory', unnest(['row_count_anomaly', 'nulls', 'duplicates']), count(*),
           unnest([(count(*) NOT BETWEEN 50 AND 50000)::INT,
                   3 * count(*) - count(sku_id) - count(stock_on_hand) - count(reorder_point),
                   count(*) - count(DISTINCT sku_id)])
    FROM sku_inventory
    UNION ALL
    SELECT 'crm_customers', unnest(['row_count_anomaly', 'nulls', 'duplicates']), count(*),
           unnest([(count(*) NOT BETWEEN 100 AND 2000000)::INT,
                   3 * count(*) - count(customer_id) - 2 * count(customer_lifetime_value_gbp),
                   count(*) - count(DISTINCT row(customer_id, updated_at))])
    FROM crm_customers
)
SELECT table_name, check_name,
       CASE WHEN rows_failed = 0 THEN 'PASS'
            WHEN check_name = 'price_sanity' AND 100 * rows_failed < rows_checked THEN 'WARN' ELSE 'FAIL' END AS status,
       rows_checked, rows_failed
FROM counted
