WITH counted(fact_table, fact_column, dimension_table, rows_checked, keyed, matched) AS (
    SELECT 'invoice_lines', 'stock_code', 'sku_inventory', count(*), count(stock_code),
           count(*) FILTER (stock_code IN (SELECT sku_id FROM sku_inventory)) FROM invoice_lines
    UNION ALL SELECT 'retail_extract', 'stock_code', 'sku_inventory', count(*), count(stock_code),
           count(*) FILTER (stock_code IN (SELECT sku_id FROM sku_inventory)) FROM retail_extract
    UNION ALL SELECT 'stock_snapshots', 'product_id', 'sku_inventory', count(*), count(product_id),
           count(*) FILTER (product_id IN (SELECT sku_id FROM sku_inventory)) FROM stock_snapshots
    UNION ALL SELECT 'invoice_lines', 'stock_code', 'sku_costs', count(*), count(stock_code),
           count(*) FILTER (stock_code IN (SELECT sku_id FROM sku_costs)) FROM invoice_lines
    UNION ALL SELECT 'invoice_lines', 'customer_id', 'crm_customers', count(*), count(customer_id),
           count(*) FILTER (customer_id IN (SELECT customer_id FROM crm_customers)) FROM invoice_lines
    UNION ALL SELECT 'campaign_contacts', 'customer_id', 'crm_customers', count(*), count(customer_id),
           count(*) FILTER (customer_id IN (SELECT customer_id FROM crm_customers)) FROM campaign_contacts
)
SELECT fact_table, fact_column, dimension_table, if(matched = rows_checked, 'PASS', 'FAIL') AS status, rows_checked,
       rows_checked - matched AS rows_failed, rows_checked - keyed AS null_keys
FROM counted
