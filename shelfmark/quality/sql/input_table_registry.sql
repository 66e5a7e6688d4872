WITH inputs(table_name, row_count, column_count, min_rows, filled) AS (
    SELECT 'invoice_lines', count(*), 18, 40000::BIGINT,
           [count(invoice_no), count(stock_code), count(net_revenue_gbp), count(channel)] FROM invoice_lines
    UNION ALL SELECT 'sku_inventory', count(*), 15, 400,
           [count(sku_id), count(stock_on_hand), count(safety_stock), count(reorder_point)] FROM sku_inventory
    UNION ALL SELECT 'campaign_contacts', count(*), 10, 5000,
           [count(campaign_id), count(customer_id), count(conversion_flag)] FROM campaign_contacts
    UNION ALL SELECT 'landed_cost', count(*), 12, 400,
           [count(sku_id), count(landed_cost_gbp), count(gross_margin_pct)] FROM {{landed_cost}}
    UNION ALL SELECT 'crm_profile', count(*), 14, 8000,
           [count(customer_id), count(customer_lifetime_value_gbp), count(loyalty_tier)] FROM {{crm_profile}}
)
SELECT * EXCLUDE (filled), len(list_filter(filled, lambda cells: cells = 0))::INT AS unusable_columns,
       row_count >= min_rows AND unusable_columns = 0 AS is_valid
FROM inputs
