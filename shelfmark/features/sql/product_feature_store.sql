SELECT traded.*, price_band, price_elasticity_estimate, promo_frequency, avg_discount_pct,
       coalesce(is_sparse, false) AS is_sparse, days_cover, stockout_probability, abc_class, xyz_class
FROM {{product_features}} traded
LEFT JOIN {{price_features}} USING (stock_code)
LEFT JOIN {{sparse_demand}} USING (stock_code)
LEFT JOIN {{inventory_features}} USING (stock_code)
