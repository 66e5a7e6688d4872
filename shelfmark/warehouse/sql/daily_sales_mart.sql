SELECT invoice_date AS sale_date, product_key, channel_key, product_id, title_clean,
       ['shopify_uk', 'ebay_uk'][channel_key] AS channel_id, ['Shopify UK Store', 'eBay UK'][channel_key] AS channel_name,
       is_uk_bank_holiday, is_peak_trading, count(DISTINCT order_id) AS order_count, sum(quantity)::BIGINT AS units_sold,
       sum(gross_sales_gbp)::DECIMAL(18, 2) AS gross_sales_gbp,
       sum(gross_margin_estimate_gbp)::DECIMAL(18, 2) AS gross_margin_estimate_gbp
FROM {{fact_transaction_upsert}} LEFT JOIN {{dim_product}} USING (product_key) LEFT JOIN {{dim_calendar}} USING (date_key)
GROUP BY ALL
