WITH latest AS (
    SELECT o.source, dimensions_series_label AS series, dimensions_time_id AS period,
           try_cast(period || '-01' AS DATE) AS month, try_cast(observation AS DECIMAL(18, 4)) AS sales_index,
           (sales_index::DECIMAL(30, 4) * 10000)::HUGEINT AS points
    FROM {{ingest_sales_indices}} o JOIN market_feeds USING (file_id)
    WHERE series IS NOT NULL AND month::VARCHAR = period || '-01' AND regexp_full_match(observation, '-?[0-9]+(\.[0-9]+)?')
    QUALIFY row_number() OVER (PARTITION BY o.source, series, period
                               ORDER BY landed_at DESC, file_id DESC, observation_no DESC) = 1
)
SELECT n.source, n.series, n.period, n.sales_index,
       (round(1000000 * (n.points - m.points) / nullif(m.points, 0))::BIGINT * 0.0001)::DECIMAL(18, 4) AS mom_change_pct,
       (round(1000000 * (n.points - y.points) / nullif(y.points, 0))::BIGINT * 0.0001)::DECIMAL(18, 4) AS yoy_change_pct
FROM latest n
LEFT JOIN latest m ON (m.source, m.series) = (n.source, n.series) AND m.month = n.month - INTERVAL 1 MONTH
LEFT JOIN latest y ON (y.source, y.series) = (n.source, n.series) AND y.month = n.month - INTERVAL 12 MONTH
