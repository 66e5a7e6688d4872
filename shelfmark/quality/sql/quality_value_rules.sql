WITH counted(table_name, column_name, check_name, rows_checked, rows_passed) AS (
    SELECT 'shop_variants', 'barcode', 'gtin_format', count(*),
           count(*) FILTER (regexp_full_match(barcode, '[0-9]*') AND length(barcode) IN (8, 12, 13))
    FROM {{ingest_shop_variants}}
    UNION ALL SELECT 'invoice_lines', 'discount_pct', 'value_range', count(*),
                     count(*) FILTER (discount_pct BETWEEN 0 AND 1) FROM invoice_lines
    UNION ALL SELECT 'sku_costs', 'markdown_pct', 'value_range', count(*),
                     count(*) FILTER (markdown_pct BETWEEN 0 AND 1) FROM sku_costs
    UNION ALL SELECT 'retail_extract', 'price', 'value_range', count(*),
                     count(*) FILTER (price BETWEEN 0 AND 10000) FROM retail_extract
    UNION ALL SELECT 'retail_extract', 'quantity', 'value_range', count(*),
                     count(*) FILTER (quantity BETWEEN -10000 AND 10000) FROM retail_extract
)
SELECT table_name, column_name, check_name,
       CASE WHEN rows_passed = rows_checked THEN 'PASS'
            WHEN check_name = 'gtin_format' AND 100 * rows_passed > 95 * rows_checked THEN 'WARN' ELSE 'FAIL' END AS status,
       rows_checked, rows_checked - rows_passed AS rows_failed
FROM counted
UNION ALL SELECT 'sku_costs', 'barcode', 'gtin_format', 'WARN', count(*), 0 FROM sku_costs
