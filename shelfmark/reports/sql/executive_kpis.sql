SELECT coalesce(sum(net_revenue_gbp), 0)::DECIMAL(18, 2) AS total_revenue_gbp,
       coalesce(sum(quantity), 0)::BIGINT AS units_sold, count(DISTINCT invoice_no) AS order_count,
       coalesce(round(100 * sum(net_revenue_gbp) / nullif(order_count, 0)) / 100, 0)::DECIMAL(18, 2) AS avg_order_value_gbp,
       coalesce(round(1000000 * sum(gross_margin_gbp) / nullif(100 * sum(net_revenue_gbp), 0)) / 100, 0)::DECIMAL(18, 2)
           AS gross_margin_pct
FROM invoice_lines WHERE quantity > 0
