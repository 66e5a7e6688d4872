SELECT sku_id,
       CASE WHEN lead_time_days >= 0
            THEN ceil(1.6448536269514722e0 * coalesce(demand_std, 0.3 * avg_daily_demand) * sqrt(lead_time_days))
            END::BIGINT AS policy_safety_stock,
       ceil(policy_safety_stock + avg_daily_demand * lead_time_days)::BIGINT AS policy_reorder_point,
       (round(1000 * stock_on_hand / (100 * if(avg_daily_demand < 0.01, 0.01, avg_daily_demand)))::BIGINT * 0.1)
           ::DECIMAL(24, 1) AS days_cover,
       coalesce(stock_on_hand = 0, false) AS is_stockout, coalesce(days_cover > 90, false) AS is_overstock,
       coalesce(stock_on_hand <> 0 AND stock_on_hand <= policy_reorder_point, false) AS is_below_reorder
FROM sku_inventory
