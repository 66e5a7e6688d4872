WITH sources(source_name, max_age_hours, last_updated) AS (
    SELECT 'holidays', 720, max(landed_at) FROM holiday_feeds
    UNION ALL SELECT 'weather', 25, max(landed_at) FROM weather_feeds
    UNION ALL SELECT 'retail_index', 168, max(landed_at) FROM market_feeds WHERE source = 'retail_index'
    UNION ALL SELECT 'trends', 168, max(landed_at) FROM market_feeds WHERE source = 'trends'
    UNION ALL SELECT 'retail_extract', 8760, max(ingested_at) FROM retail_extract
    UNION ALL SELECT 'shop', 25, max(landed_at) FROM product_feeds WHERE source = 'shop'
    UNION ALL SELECT 'listings', 25, max(landed_at) FROM product_feeds WHERE source = 'listings'
)
SELECT *, epoch(TIMESTAMP '2024-09-01' - last_updated) / 3600 AS age_hours,
       CASE WHEN age_hours IS NULL THEN 'MISSING' WHEN age_hours <= max_age_hours THEN 'FRESH' ELSE 'STALE' END AS freshness,
       CASE WHEN age_hours <= max_age_hours THEN 'PASS' WHEN age_hours <= 1.5 * max_age_hours THEN 'WARN'
            ELSE 'FAIL' END AS check_status
FROM sources
