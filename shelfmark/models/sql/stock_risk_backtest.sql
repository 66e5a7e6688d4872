-- The normal tail comes from its power series, as for the stock features.
WITH states AS (
    SELECT * FROM sku_inventory_history WHERE stock_on_hand IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sku_id, snapshot_date ORDER BY ingested_at DESC, history_id DESC) = 1
), outcomes AS (
    SELECT now.history_id, bool_or(later.stock_on_hand <= 0)::INT AS outcome
    FROM states now JOIN states later USING (sku_id)
    WHERE later.snapshot_date - now.snapshot_date BETWEEN 1 AND now.lead_time_days
      AND now.stock_on_hand > 0 AND now.lead_time_days < DATE '2024-09-01' - now.snapshot_date
    GROUP BY ALL
), sold AS (
    SELECT history_id, avg(quantity) AS mean, coalesce(stddev_samp(quantity), 0) AS deviation
    FROM states JOIN invoice_lines ON stock_code = sku_id AND invoice_date < snapshot_date AND quantity > 0 GROUP BY ALL
), cases AS (
    SELECT snapshot_date, outcome, round(coalesce(mean, avg_daily_demand, 0) * lead_time_days, 9) AS m,
           coalesce(deviation, demand_std, 0) * sqrt(lead_time_days) AS s, (stock_on_hand - m) / s AS z,
           CASE WHEN s <= 0 THEN if(stock_on_hand < m, 1, 0) WHEN z > 7 THEN 0 WHEN z < -7 THEN 1
                ELSE round(0.5 - exp(-z * z / 2) / sqrt(2 * pi()) * list_sum(list_transform(range(100),
                           lambda k: pow(z, 2 * k + 1) * exp(k * ln(2) + lgamma(k + 1) - lgamma(2 * k + 2)))), 6)
                END AS chance
    FROM states JOIN outcomes USING (history_id) LEFT JOIN sold USING (history_id)
)
SELECT snapshot_date, CASE WHEN chance >= 0.7 THEN 'High' WHEN chance >= 0.4 THEN 'Medium' ELSE 'Low' END AS risk_band,
       count(*) AS case_count, sum(outcome)::BIGINT AS stockout_count, avg(chance) AS mean_probability,
       avg(outcome) AS stockout_rate, avg((chance - outcome) ** 2) AS brier_score
FROM cases GROUP BY ALL
