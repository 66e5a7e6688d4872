WITH placed AS (
    SELECT *, quantity AS y, row_number() OVER (PARTITION BY stock_code ORDER BY week_start) AS x FROM {{net_weeks}}
), sums AS (
    SELECT *, count(*) OVER w AS n, sum(x) OVER w AS sx, sum(y) OVER w AS sy,
           n * sum(x * y) OVER w - sx * sy AS covariation, n * sum(x * x) OVER w - sx * sx AS variation
    FROM placed WINDOW w AS (PARTITION BY stock_code ORDER BY week_start ROWS 12 PRECEDING)
)
SELECT stock_code, week_start, quantity, CASE WHEN n >= 3 THEN covariation / variation END AS trend_slope,
       CASE WHEN n >= 3 THEN if(sy = 0, 0, n * covariation / (variation * sy)) END AS relative_trend_slope
FROM sums
