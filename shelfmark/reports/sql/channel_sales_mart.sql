SELECT year(invoice_date) || '-Q' || quarter(invoice_date) AS year_quarter, channel_key,
       coalesce(c.geo_region, 'Unknown') AS geo_region, channel_type, fee::DECIMAL(5, 2) AS marketplace_fee_pct, is_direct,
       count(DISTINCT order_id) AS order_count, sum(quantity)::BIGINT AS units_sold,
       sum(f.gross_sales_gbp)::DECIMAL(18, 2) AS gross_sales_gbp,
       sum(f.gross_margin_estimate_gbp)::DECIMAL(18, 2) AS gross_margin_estimate_gbp,
       (sum(f.gross_sales_gbp) * fee * 0.01)::DECIMAL(18, 2) AS channel_fee_gbp
FROM {{fact_transaction}} f
LEFT JOIN {{dim_customer}} c USING (customer_key)
JOIN (VALUES (1, 'DTC', 2.90, true), (2, 'Marketplace', 12.80, false)) channels(channel_key, channel_type, fee, is_direct)
     USING (channel_key)
GROUP BY year_quarter, channel_key, c.geo_region, channel_type, fee, is_direct
