WITH numbers AS (
    SELECT customer_id,
           COLUMNS(['recency_days', 'frequency', 'monetary_value', 'avg_order_value', 'avg_basket_size', 'category_breadth',
                    'days_between_orders', 'customer_lifetime_value_gbp', 'total_orders'])::DOUBLE
    FROM {{customer_feature_store}}
), filled AS (
    SELECT customer_id, ifnull(COLUMNS(* EXCLUDE customer_id), median(COLUMNS(* EXCLUDE customer_id)) OVER ()) FROM numbers
)
SELECT customer_id,
       ifnull((COLUMNS(* EXCLUDE customer_id) - avg(COLUMNS(* EXCLUDE customer_id)) OVER ())
              / nullif(stddev_pop(COLUMNS(* EXCLUDE customer_id)) OVER (), 0), 0) AS 'z_\0'
FROM filled
