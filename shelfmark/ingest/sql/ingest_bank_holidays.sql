WITH newest AS (
    SELECT body FROM holiday_feeds
    WHERE json_type(if(json_valid(body), body, NULL)) = 'OBJECT'
    ORDER BY landed_at DESC, feed_id DESC LIMIT 1
)
SELECT try_cast(event ->> 'date' AS DATE) AS holiday_date, event ->> 'title' AS holiday_name, regions.key AS region,
       year(holiday_date)::INT AS year, month(holiday_date)::INT AS month
FROM newest, json_each(body) regions, unnest(json_extract(regions.value, '$.events[*]')) e(event)
WHERE holiday_date::VARCHAR = (event ->> 'date')
