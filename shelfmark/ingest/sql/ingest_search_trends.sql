SELECT field.key AS keyword, try_cast(week ->> 'date' AS DATE) AS trend_date,
       try_cast(field.value::VARCHAR AS DECIMAL(12, 1)) AS relative_interest
FROM (SELECT * FROM market_feeds WHERE source = 'trends'),
     unnest(json_extract(if(json_valid(body), body, NULL), '$[*]')) WITH ORDINALITY w(week, place),
     json_each(week) field
WHERE trend_date::VARCHAR = (week ->> 'date') AND field.key NOT IN ('date', 'isPartial')
  AND field.type IN ('UBIGINT', 'BIGINT', 'DOUBLE')
QUALIFY row_number() OVER (PARTITION BY keyword, trend_date ORDER BY landed_at DESC, file_id DESC, place DESC) = 1
