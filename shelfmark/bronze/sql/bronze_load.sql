WITH counts(table_name, source_format, row_count) AS (
    SELECT 'bank_holidays', 'ndjson', count(*) FROM {{ingest_bank_holidays}}
    UNION ALL SELECT 'weather', 'ndjson', count(*) FROM {{ingest_weather}}
    UNION ALL SELECT 'search_trends', 'ndjson', count(*) FROM {{ingest_search_trends}}
    UNION ALL SELECT 'catalog_products', 'ndjson', count(*) FROM {{ingest_catalog_products}}
    UNION ALL SELECT 'shop_variants', 'parquet', count(*) FROM {{ingest_shop_variants}}
    UNION ALL SELECT 'market_listings', 'parquet', count(*) FROM {{ingest_market_listings}}
    UNION ALL SELECT 'trade_flows', 'parquet', count(*) FROM {{ingest_trade_flows}}
    UNION ALL SELECT source, 'ndjson', count(file_id)
              FROM unnest(['retail_index', 'internet_index']) s(source)
              LEFT JOIN {{ingest_sales_indices}} USING (source) GROUP BY source
    UNION ALL SELECT 'retail_extract_' || invoice_year, 'parquet', count(row_id)
              FROM generate_series(2020, 2024) y(invoice_year)
              LEFT JOIN {{ingest_retail_extract}} USING (invoice_year) GROUP BY invoice_year
)
SELECT table_name, source_format, if(row_count > 0, 'loaded', 'skipped') AS status, row_count FROM counts
