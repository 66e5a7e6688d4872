SELECT * FROM {{fact_transaction}}
WHERE row_id IN (
    SELECT row_id FROM {{ingest_retail_extract}}
    QUALIFY row_number() OVER (PARTITION BY invoice_no, stock_code, invoice_date ORDER BY ingested_at DESC, row_id DESC) = 1
)
