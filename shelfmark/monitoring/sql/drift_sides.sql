-- The customer features of the baseline period and of today, stacked.
SELECT false AS is_current, * FROM (
    WITH invoice_lines AS (SELECT * FROM invoice_lines WHERE invoice_date < TIMESTAMP '2024-06-01')
    SELECT * FROM {{customer_feature_store}}
)
UNION ALL
SELECT true, * FROM {{customer_feature_store}}
