WITH keys AS (
    SELECT 'dim_calendar' AS table_name, date_key AS key FROM {{dim_calendar}}
    UNION ALL BY NAME SELECT 'dim_channel' AS table_name, unnest(['1', '2', '3', '4', '5']) AS key
    UNION ALL BY NAME SELECT 'dim_customer' AS table_name, customer_key AS key FROM {{dim_customer}}
    UNION ALL BY NAME SELECT 'dim_product' AS table_name, product_key AS key FROM {{dim_product}}
    UNION ALL BY NAME SELECT 'fact_transaction' AS table_name, transaction_key AS key, product_key, customer_key
                      FROM {{fact_transaction}}
    UNION ALL BY NAME SELECT 'fact_inventory_position' AS table_name, inventory_snapshot_key AS key, product_key
                      FROM {{fact_inventory_position}}
    UNION ALL BY NAME SELECT 'fact_market_signal' AS table_name, market_signal_key AS key FROM {{fact_market_signal}}
    UNION ALL BY NAME SELECT 'fact_weather' AS table_name, weather_key AS key FROM {{fact_weather}}
)
SELECT table_name, count(key) AS row_count, count(DISTINCT key) AS key_count,
       count(*) FILTER (product_key = 'UNKNOWN') AS unknown_product_rows,
       count(*) FILTER (customer_key = 'UNKNOWN') AS unknown_customer_rows
FROM unnest(['dim_calendar', 'dim_channel', 'dim_customer', 'dim_product', 'fact_transaction',
             'fact_inventory_position', 'fact_market_signal', 'fact_weather']) t(table_name)
LEFT JOIN keys USING (table_name)
GROUP BY table_name
