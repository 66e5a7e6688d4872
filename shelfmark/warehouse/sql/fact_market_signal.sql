WITH signals(signal_date, signal_type, dimension_value, signal_value, yoy_change) AS (
    SELECT (period || '-01')::DATE, replace(source, '_index', '_sales_index'), series, sales_index, yoy_change_pct
    FROM {{index_growth}}
    UNION ALL
    SELECT trend_date, 'search_interest', keyword, relative_interest, NULL FROM {{ingest_search_trends}}
)
SELECT md5(concat_ws('-', signal_date, signal_type, dimension_value)) AS market_signal_key, signal_date,
       strftime(signal_date, '%Y%m%d') AS date_key, signal_type, dimension_value, signal_value, yoy_change
FROM signals
