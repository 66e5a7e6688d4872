WITH ranged AS (
    SELECT *, min(relative_interest) OVER w AS low, max(relative_interest) OVER w AS high
    FROM {{ingest_search_trends}} WINDOW w AS (PARTITION BY keyword)
)
SELECT keyword, trend_date, relative_interest,
       coalesce(round((10000 * (relative_interest - low)) / nullif(10 * (high - low), 0)) / 10, 50)::DECIMAL(12, 1)
           AS scaled_interest
FROM ranged
