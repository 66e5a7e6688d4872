WITH stacked AS (
    SELECT sku_id, unit_price_gbp AS price,
           CASE WHEN category IN ('skincare', 'makeup', 'sun_care') THEN '3304' WHEN category = 'haircare' THEN '3305'
                WHEN category = 'fragrance' THEN '3303' WHEN category = 'bath_body' THEN '3307'
                WHEN category = 'vitamins_supplements' THEN '2106' END AS hs_code,
           (unit_cost_gbp * CASE WHEN hs_code = '2106' THEN 0.050 WHEN hs_code <> '2106' THEN 0.067 END)::DECIMAL(18, 4)
               AS import_duty_gbp,
           if(weight_grams IS NULL, NULL, least(greatest(0.5 + 0.004 * weight_grams, 0.5), 3))::DECIMAL(18, 4)
               AS freight_cost_gbp,
           (unit_cost_gbp + import_duty_gbp + freight_cost_gbp)::DECIMAL(18, 4) AS landed_cost_gbp,
           (price * 0.1545)::DECIMAL(18, 4) AS marketplace_fee_gbp,
           (price * 0.128)::DECIMAL(18, 4) AS auction_fee_gbp,
           (price * 0.029 + 0.30)::DECIMAL(18, 4) AS shop_fee_gbp,
           (price * markdown_pct)::DECIMAL(18, 4) AS markdown_cost_gbp,
           (landed_cost_gbp + marketplace_fee_gbp + fulfilment_cost_gbp + packaging_cost_gbp
               + markdown_cost_gbp)::DECIMAL(18, 4) AS total_cost_gbp,
           (price - total_cost_gbp)::DECIMAL(18, 4) AS gross_margin_gbp
    FROM sku_costs
)
SELECT * EXCLUDE (price),
       if(price <= 0, 0, round((gross_margin_gbp::DECIMAL(30, 4) * 1000000)::HUGEINT / (price * 100)::HUGEINT)::BIGINT * 0.0001)
           ::DECIMAL(18, 4) AS gross_margin_pct
FROM stacked
