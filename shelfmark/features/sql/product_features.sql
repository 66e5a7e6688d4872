WITH recent AS (
    SELECT *, count(category) OVER (PARTITION BY stock_code, category) AS category_lines,
           count(brand) OVER (PARTITION BY stock_code, brand) AS brand_lines
    FROM invoice_lines
    WHERE stock_code IS NOT NULL AND invoice_date >= (SELECT max(invoice_date) - INTERVAL 12 MONTH FROM invoice_lines)
), totals AS (
    SELECT stock_code, coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS total_units_sold_12m,
           coalesce(sum(net_revenue_gbp) FILTER (net_revenue_gbp > 0), 0)::DECIMAL(18, 2) AS total_revenue_12m,
           avg(unit_price_gbp) AS avg_unit_price, stddev_samp(unit_price_gbp) AS price_std,
           price_std / nullif(avg_unit_price, 0) AS price_cv, count(DISTINCT invoice_date) AS n_orders_12m,
           count(DISTINCT customer_id) AS n_distinct_customers_12m, avg(is_return::INT) AS return_rate,
           avg(line_no) AS avg_basket_position, first(category ORDER BY category_lines DESC, category) AS category_l1,
           first(brand ORDER BY brand_lines DESC, brand) AS brand
    FROM recent GROUP BY stock_code
), seasons AS (
    SELECT stock_code, round(stddev_samp(units) / avg(units), 12) > 0.3 AS varies,
           first(month ORDER BY units DESC, month)::INT AS peak_month
    FROM (SELECT stock_code, month(invoice_date) AS month, sum(quantity) AS units FROM recent WHERE quantity > 0 GROUP BY ALL)
    GROUP BY stock_code
)
SELECT totals.* EXCLUDE (category_l1, brand), coalesce(varies, false) AS is_seasonal, peak_month, category_l1, brand,
       100 * (avg_unit_price - unit_cost_gbp) / nullif(avg_unit_price, 0) AS unit_margin_pct
FROM totals LEFT JOIN seasons USING (stock_code) LEFT JOIN sku_costs ON sku_id = stock_code
