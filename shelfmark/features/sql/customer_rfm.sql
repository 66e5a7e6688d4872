WITH lines AS (SELECT *, max(invoice_date) OVER ()::DATE::TIMESTAMP AS as_of FROM invoice_lines),
measures AS (
    SELECT customer_id, floor((epoch(as_of) - epoch(max(invoice_date))) / 86400)::INT AS recency_days,
           count(DISTINCT invoice_date) AS frequency, coalesce(sum(net_revenue_gbp), 0)::DECIMAL(18, 2) AS monetary_value
    FROM lines
    WHERE customer_id IS NOT NULL AND is_return IS NOT TRUE AND invoice_date BETWEEN as_of - INTERVAL 365 DAY AND as_of
    GROUP BY customer_id, as_of
), ranked AS (
    SELECT *, greatest(count(*) OVER () - 1, 1) AS steps,
           row_number() OVER (ORDER BY frequency, customer_id) - 1 AS f_step,
           row_number() OVER (ORDER BY monetary_value, customer_id) - 1 AS m_step,
           quantile_cont(recency_days, [0.2, 0.4, 0.6, 0.8]) OVER () AS edges
    FROM measures
)
SELECT customer_id, recency_days, frequency, monetary_value, monetary_value / frequency AS avg_order_value,
       5 - len(list_filter(edges, lambda edge: round(edge, 6) < recency_days))::INT AS r_score,
       greatest(1, ceil(5 * f_step / steps))::INT AS f_score, greatest(1, ceil(5 * m_step / steps))::INT AS m_score,
       100 * r_score + 10 * f_score + m_score AS rfm_score, rfm_score::VARCHAR AS rfm_segment
FROM ranked
