WITH lines AS (
    SELECT stock_code, quantity, discount_pct, (100 * unit_price_gbp)::BIGINT AS price,
           lag(price) OVER w AS old_price, lag(quantity) OVER w AS old_quantity,
           10 * price < 9 * median(price) OVER (PARTITION BY stock_code) AS is_promo
    FROM invoice_lines
    WHERE stock_code IS NOT NULL AND invoice_date IS NOT NULL AND quantity IS NOT NULL AND unit_price_gbp IS NOT NULL
    WINDOW w AS (PARTITION BY stock_code ORDER BY invoice_date, invoice_no, line_no)
), changes AS (
    SELECT *, CASE WHEN old_price <> 0 AND old_quantity <> 0 THEN (price - old_price) / old_price END AS x,
           CASE WHEN x IS NOT NULL THEN (quantity - old_quantity) / old_quantity END AS y
    FROM lines
)
SELECT stock_code, avg(price) / 100 AS avg_unit_price,
       CASE WHEN avg(price) < 500 THEN 'Budget' WHEN avg(price) < 2000 THEN 'Mid'
            WHEN avg(price) < 5000 THEN 'Premium' ELSE 'Luxury' END AS price_band,
       CASE WHEN count(*) >= 4 AND count(DISTINCT x) >= 2
            THEN if(abs(regr_slope(y, x)) < 1e-9, 0, regr_slope(y, x)) END AS price_elasticity_estimate,
       coalesce(sum(discount_pct) FILTER (is_promo) / count(discount_pct) FILTER (is_promo), 0) AS avg_discount_pct,
       avg(is_promo::INT) AS promo_frequency
FROM changes GROUP BY stock_code
