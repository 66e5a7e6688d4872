WITH contents(table_name, column_name, rows_checked, times) AS (
    SELECT 'invoice_lines', 'invoice_date', count(*), list(invoice_date) FROM invoice_lines
    UNION ALL SELECT 'retail_extract', 'invoice_date', count(*), list(invoice_time) FROM {{timed_extract}}
    UNION ALL SELECT 'stock_snapshots', 'snapshot_date', count(*), list(snapshot_date) FROM stock_snapshots
    UNION ALL SELECT 'crm_customers', 'first_purchase_date', count(*), list(first_purchase_date) FROM crm_customers
    UNION ALL SELECT 'campaign_contacts', 'sent_date', count(*), list(sent_date) FROM campaign_contacts
    UNION ALL SELECT 'sku_inventory', NULL, count(*), NULL FROM sku_inventory
    UNION ALL SELECT 'sku_costs', NULL, count(*), NULL FROM sku_costs
    UNION ALL SELECT 'product_feeds', NULL, count(*), NULL FROM product_feeds
    UNION ALL SELECT 'market_feeds', NULL, count(*), NULL FROM market_feeds
    UNION ALL SELECT 'weather_feeds', NULL, count(*), NULL FROM weather_feeds
    UNION ALL SELECT 'holiday_feeds', NULL, count(*), NULL FROM holiday_feeds
    UNION ALL SELECT 'run_logs', NULL, count(*), NULL FROM run_logs
), ordered AS (
    SELECT *, list_sort(list_distinct(coalesce(times, []))) AS t FROM contents WHERE column_name IS NOT NULL
), gaps AS (
    SELECT *, len(list_filter(list_zip(t, t[2:]), lambda pair: pair[2] >= pair[1] + INTERVAL 192 HOUR)) AS found FROM ordered
), results(table_name, check_name, column_name, status, rows_checked, rows_failed) AS (
    SELECT table_name, 'date_continuity', column_name, if(found > 0 OR len(t) < 2, 'WARN', 'PASS'), rows_checked, found
    FROM gaps
    UNION ALL
    SELECT table_name, 'row_count_anomaly', NULL, if(rows_checked BETWEEN 1 AND 10000000, 'PASS', 'FAIL') AS status,
           rows_checked, (status = 'FAIL')::BIGINT
    FROM contents
)
SELECT *, arg_min(status, list_position(['FAIL', 'WARN', 'PASS'], status)) OVER () AS overall_status FROM results
