WITH weeks AS (SELECT *, count(DISTINCT week_start) OVER () AS total_weeks FROM {{net_weeks}})
SELECT stock_code, total_weeks, total_weeks - count(*) + count(*) FILTER (quantity = 0) AS zero_weeks,
       zero_weeks / total_weeks AS zero_share, 5 * zero_weeks >= 3 * total_weeks AS is_sparse
FROM weeks GROUP BY stock_code, total_weeks
