WITH members AS (
    SELECT dimension, member, coalesce(sum(net_revenue_gbp), 0)::DECIMAL(18, 2) AS revenue_gbp
    FROM invoice_lines UNPIVOT (member FOR dimension IN (channel, category))
    WHERE quantity > 0 GROUP BY ALL
)
SELECT *, 100 * (revenue_gbp / nullif(sum(revenue_gbp) OVER (PARTITION BY dimension), 0)) AS revenue_share_pct,
       row_number() OVER w::INT AS revenue_rank,
       coalesce(revenue_gbp - lead(revenue_gbp) OVER w, 0)::DECIMAL(18, 2) AS lead_over_next_gbp
FROM members WINDOW w AS (PARTITION BY dimension ORDER BY revenue_gbp DESC, member)
