SELECT file_id, place::INT AS observation_no, source,
       item ->> '$.dimensions.time.id' AS dimensions_time_id,
       item ->> '$.dimensions.series.label' AS dimensions_series_label,
       item ->> 'observation' AS observation, item ->> '$.metadata.marking' AS metadata_marking
FROM market_feeds,
     unnest(json_extract(if(json_valid(body), body, NULL), '$.observations[*]')) WITH ORDINALITY o(item, place)
WHERE source IN ('retail_index', 'internet_index')
