WITH regular AS (
    SELECT stock_code, median(unit_price_gbp::DOUBLE) AS regular_price
    FROM invoice_lines WHERE invoice_date IS NOT NULL AND quantity IS NOT NULL GROUP BY stock_code
), weeks AS (
    SELECT *, round(avg_unit_price - 0.9 * regular_price, 10) < 0 AS is_promo,
           CASE WHEN category_l1 IS NOT NULL
                THEN sum(units_sold) OVER (PARTITION BY category_l1, week_start) - units_sold END AS rest
    FROM {{weekly_history}} LEFT JOIN regular USING (stock_code) WHERE units_sold > 0
), promo AS (
    SELECT *, week_start - 7 * row_number() OVER (PARTITION BY stock_code ORDER BY week_start)::INT AS run
    FROM weeks WHERE is_promo
), runs AS (
    SELECT stock_code, min(week_start) AS start_week, count(*)::INT AS promo_weeks,
           sum(units_sold)::BIGINT AS promo_units, regular_price, avg(rest) AS rest_in_run,
           sum(units_sold * (regular_price - avg_unit_price)) AS markdown_gbp
    FROM promo GROUP BY stock_code, run, regular_price
), earlier AS (
    SELECT stock_code, start_week, units_sold, rest FROM runs JOIN weeks USING (stock_code)
    WHERE NOT is_promo AND week_start < start_week
    QUALIFY row_number() OVER (PARTITION BY stock_code, start_week ORDER BY week_start DESC) <= 4
), baselines AS (
    SELECT stock_code, start_week, avg(units_sold) AS usual_units, avg(rest) AS usual_rest FROM earlier GROUP BY ALL
)
SELECT stock_code, start_week, promo_weeks, promo_units, regular_price, promo_weeks * usual_units AS expected_units,
       promo_units / expected_units AS uplift_ratio, markdown_gbp,
       (promo_units - expected_units) * (regular_price - unit_cost_gbp) - markdown_gbp AS incremental_margin_gbp,
       incremental_margin_gbp / nullif(markdown_gbp, 0) AS roi,
       rest_in_run / nullif(usual_rest, 0) AS rest_of_category_ratio
FROM runs LEFT JOIN baselines USING (stock_code, start_week) LEFT JOIN sku_costs ON sku_id = stock_code
