WITH outputs(output_name, row_count) AS (
    SELECT 'quality_standard_suite', 10::BIGINT
    UNION ALL SELECT 'product_feature_store', count(*) FROM {{product_features}}
    UNION ALL SELECT unnest(['customer_feature_store', 'churn_scores']), count(*) FROM {{customer_rfm}}
    UNION ALL SELECT 'inventory_risk_scores', count(*) FROM sku_inventory
    UNION ALL SELECT unnest(['sku_trends', 'category_trends']), unnest([count(*), count(DISTINCT category_l1)])
              FROM {{sku_trends}}
)
SELECT *, (SELECT arg_min(status, list_position(['FAIL', 'WARN', 'PASS'], status)) FROM {{quality_standard_suite}})
              AS data_quality_status,
       'completed' AS run_status
FROM outputs
