WITH products AS MATERIALIZED {{dim_product}},
keys AS (SELECT product_id, arg_min(product_key, source_system) AS known_key FROM products GROUP BY product_id),
matched AS (SELECT *, coalesce(known_key, 'UNKNOWN') AS product_key FROM stock_snapshots LEFT JOIN keys USING (product_id))
SELECT snapshot_id, md5(concat_ws('-', product_key, warehouse_id, snapshot_date)) AS inventory_snapshot_key,
       snapshot_date, strftime(snapshot_date, '%Y%m%d') AS date_key, product_key, warehouse_id, stock_on_hand,
       safety_stock, reorder_point, lead_time_days, avg_daily_units_sold_30d,
       (round(1000 * stock_on_hand / nullif(100 * avg_daily_units_sold_30d, 0))::BIGINT * 0.1)::DECIMAL(24, 1) AS days_cover,
       stock_on_hand <= 0 AS is_stockout, stock_on_hand < reorder_point AS is_below_reorder_point,
       stock_on_hand > 3 * reorder_point AS is_overstock
FROM matched
