WITH lines AS (
    SELECT *, max(invoice_date) OVER ()::DATE - INTERVAL 90 DAY AS recent_start,
           ['Winter', 'Spring', 'Summer', 'Autumn'][month(invoice_date) % 12 // 3 + 1] AS season
    FROM invoice_lines QUALIFY customer_id IS NOT NULL AND invoice_date IS NOT NULL
), baskets AS (
    SELECT customer_id, coalesce(sum(quantity), 0) AS units,
           floor(epoch(min(invoice_date) - lag(min(invoice_date)) OVER (PARTITION BY customer_id ORDER BY min(invoice_date)))
                 / 86400) AS gap
    FROM lines GROUP BY customer_id, invoice_no
), rhythm AS (
    SELECT customer_id, avg(units) AS avg_basket_size, avg(gap) AS days_between_orders FROM baskets GROUP BY ALL
), counts AS (
    SELECT customer_id, count(DISTINCT category) AS category_breadth,
           count(DISTINCT invoice_no) FILTER (invoice_date >= recent_start) AS a,
           count(DISTINCT invoice_no) FILTER (invoice_date < recent_start AND invoice_date >= recent_start - INTERVAL 90 DAY) AS b
    FROM lines GROUP BY customer_id
), channels AS (
    SELECT customer_id, channel FROM lines WHERE channel IS NOT NULL GROUP BY customer_id, channel
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, channel) = 1
), seasons AS (
    SELECT customer_id, season FROM lines GROUP BY customer_id, season
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY coalesce(sum(net_revenue_gbp), 0) DESC, season) = 1
)
SELECT customer_id, avg_basket_size, category_breadth, coalesce(channel, 'Unknown') AS channel_preference, days_between_orders,
       CASE WHEN 10 * a > 11 * b THEN 'increasing' WHEN 10 * a < 9 * b THEN 'declining' ELSE 'stable' END
           AS purchase_frequency_trend,
       season AS preferred_season
FROM rhythm JOIN counts USING (customer_id) JOIN seasons USING (customer_id) LEFT JOIN channels USING (customer_id)
