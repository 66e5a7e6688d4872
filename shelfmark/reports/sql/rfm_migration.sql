WITH earlier AS (
    WITH invoice_lines AS (SELECT * FROM invoice_lines WHERE invoice_date < TIMESTAMP '2024-03-01')
    SELECT * FROM {{customer_rfm}}
), moves AS (
    SELECT unnest(['r', 'f', 'm']) AS dimension, unnest([b.r_score, b.f_score, b.m_score]) AS old_score,
           unnest([a.r_score, a.f_score, a.m_score]) AS new_score,
           coalesce(a.monetary_value, 0) - coalesce(b.monetary_value, 0) AS change
    FROM earlier b FULL JOIN {{customer_rfm}} a USING (customer_id)
)
SELECT dimension, coalesce(old_score, 0) AS from_score, coalesce(new_score, 0) AS to_score, count(*) AS customers,
       sum(change)::DECIMAL(18, 2) AS monetary_change_gbp,
       count(*) / sum(count(*)) OVER (PARTITION BY dimension, old_score) AS share_of_from
FROM moves GROUP BY dimension, old_score, new_score
