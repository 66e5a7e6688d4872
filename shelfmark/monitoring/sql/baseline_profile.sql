WITH documents AS (
    SELECT 'product_feature_store' AS feature_table, to_json(t) AS document FROM {{product_feature_store}} t
    UNION ALL SELECT 'customer_feature_store', to_json(t) FROM {{customer_feature_store}} t
), numeric_columns(feature_table, column_name) AS (
    SELECT 'product_feature_store',
           unnest(['total_units_sold_12m', 'total_revenue_12m', 'avg_unit_price', 'price_std', 'price_cv', 'n_orders_12m',
                   'n_distinct_customers_12m', 'return_rate', 'avg_basket_position', 'is_seasonal', 'peak_month',
                   'unit_margin_pct', 'price_elasticity_estimate', 'promo_frequency', 'avg_discount_pct', 'is_sparse',
                   'days_cover', 'stockout_probability'])
    UNION ALL
    SELECT 'customer_feature_store',
           unnest(['recency_days', 'frequency', 'monetary_value', 'avg_order_value', 'r_score', 'f_score', 'm_score',
                   'rfm_score', 'avg_basket_size', 'category_breadth', 'days_between_orders',
                   'customer_lifetime_value_gbp', 'total_orders', 'is_active'])
), cells AS (
    SELECT feature_table, cell.key AS column_name, cell.value ->> '$' AS text, try_cast(cell.value AS DOUBLE) AS number,
           cell.type = 'NULL' AS is_null
    FROM documents, json_each(document) cell WHERE cell.key NOT IN ('stock_code', 'customer_id')
)
(SELECT feature_table, column_name,
        row_number() OVER (PARTITION BY feature_table, column_name ORDER BY count(*) DESC, text)::INT AS value_rank,
        text AS top_value, count(*) AS value_count
 FROM cells ANTI JOIN numeric_columns USING (feature_table, column_name)
 WHERE NOT is_null GROUP BY feature_table, column_name, text QUALIFY value_rank <= 50)
UNION ALL BY NAME
SELECT feature_table, column_name, 0 AS value_rank, avg(number) AS mean_value, stddev_samp(number) AS std_value,
       min(number) AS min_value, max(number) AS max_value, count(*) FILTER (is_null) AS null_count
FROM numeric_columns LEFT JOIN cells USING (feature_table, column_name) GROUP BY feature_table, column_name
