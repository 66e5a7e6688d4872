SELECT row_id, stock_code, starts_with(invoice_no, 'C') OR quantity < 0 AS is_return,
       round(if(is_return, -1, 1) * abs(quantity) * price, 2)::DECIMAL(18, 2) AS gross_sales_gbp,
       round(gross_sales_gbp::DECIMAL(30, 2) * coalesce(discount_pct, 0), 2)::DECIMAL(18, 2) AS discount_amount_gbp,
       (gross_sales_gbp - discount_amount_gbp)::DECIMAL(18, 2) AS net_revenue_gbp,
       CASE category WHEN 'skincare' THEN 0.55 WHEN 'haircare' THEN 0.48 WHEN 'fragrance' THEN 0.65
                     WHEN 'bath_body' THEN 0.45 WHEN 'vitamins_supplements' THEN 0.45 WHEN 'makeup' THEN 0.58
                     WHEN 'sun_care' THEN 0.50 END::DECIMAL(5, 4) AS gross_margin_pct,
       round(net_revenue_gbp::DECIMAL(30, 2) * gross_margin_pct, 2)::DECIMAL(18, 2) AS gross_margin_gbp
FROM {{ingest_retail_extract}} LEFT JOIN sku_inventory ON sku_id = stock_code
