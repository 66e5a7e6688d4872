-- The normal tail comes from its power series: 1/2 - density(z) * sum of z^(2k+1) / (2k+1)!!.
WITH sold AS (
    SELECT stock_code, avg(quantity) AS mean, coalesce(stddev_samp(quantity), 0) AS deviation
    FROM invoice_lines WHERE quantity > 0 GROUP BY ALL
), stocked AS (
    SELECT sku_id, stock_on_hand, safety_stock, reorder_point, lead_time_days, abc_class AS stored_class,
           coalesce(mean, avg_daily_demand, 0) AS d, coalesce(deviation, demand_std, 0) AS sd,
           round(d * lead_time_days, 9) AS m, sd * sqrt(greatest(lead_time_days, 0)) AS s, (stock_on_hand - m) / s AS z
    FROM sku_inventory LEFT JOIN sold ON stock_code = sku_id
)
SELECT sku_id AS stock_code, stock_on_hand, safety_stock, reorder_point, lead_time_days, d AS avg_daily_demand,
       sd AS demand_std, greatest(0, stock_on_hand / nullif(d, 0)) AS days_cover,
       CASE WHEN s <= 0 THEN if(stock_on_hand < m, 1, 0) WHEN z > 7 THEN 0 WHEN z < -7 THEN 1
            ELSE round(0.5 - exp(-z * z / 2) / sqrt(2 * pi()) * list_sum(list_transform(range(100),
                       lambda k: pow(z, 2 * k + 1) * exp(k * ln(2) + lgamma(k + 1) - lgamma(2 * k + 2)))), 6)
            END AS stockout_probability,
       coalesce(abc_class, stored_class, 'C') AS abc_class, coalesce(xyz_class, 'Z') AS xyz_class
FROM stocked LEFT JOIN {{abc_xyz_classes}} classes ON classes.stock_code = sku_id
