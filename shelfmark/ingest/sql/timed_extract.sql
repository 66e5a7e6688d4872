-- The raw export with its invoice time, which is null unless the text is a real time in a known spelling.
WITH spelled AS (
    SELECT *, replace(invoice_date, 'T', ' ') || if(length(invoice_date) = 10, ' 00:00:00', '') AS full_text
    FROM retail_extract
)
SELECT * EXCLUDE (full_text),
       CASE WHEN strftime(try_cast(full_text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = full_text AND length(full_text) = 19
            THEN try_cast(full_text AS TIMESTAMP) END AS invoice_time
FROM spelled
