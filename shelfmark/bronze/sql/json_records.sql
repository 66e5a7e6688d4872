-- The records of the market files. The record text is equal to Spark's in value, not in spelling.
WITH files AS (
    SELECT file_id, source, if(json_valid(body), body, NULL)::JSON AS whole,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '\S')) AS lines
    FROM market_feeds
), shaped AS (
    SELECT *,
           list_filter(['results', 'data', 'records', 'items'], lambda name: json_type(whole, name) = 'ARRAY')[1] AS wrapper,
           CASE WHEN list_bool_and(list_transform(lines, lambda line: json_type(if(json_valid(line), line, '0')) = 'OBJECT'))
                     THEN 'lines'
                WHEN json_type(whole) = 'ARRAY' THEN 'array'
                WHEN wrapper IS NOT NULL THEN 'wrapped'
                WHEN json_type(whole) = 'OBJECT' THEN 'keyed' END AS layout
    FROM files
), lists AS (
    SELECT file_id, source, layout, 0 AS field_no, NULL AS region,
           CASE layout WHEN 'lines' THEN lines::JSON[]
                       WHEN 'array' THEN json_extract(whole, '$[*]')
                       WHEN 'wrapped' THEN json_extract(whole -> wrapper, '$[*]') END AS elements
    FROM shaped
    UNION ALL
    SELECT file_id, source, layout, field.id, if(field.type = 'ARRAY', field.key, NULL),
           if(field.type = 'ARRAY', json_extract(field.value, '$[*]'), [json_object('_key', field.key, '_value', field.value)])
    FROM shaped, json_each(whole) field
    WHERE layout = 'keyed'
)
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY field_no, place)::INT AS record_no,
       source, layout, region, len(json_keys(element))::INT AS field_count, element::VARCHAR AS record
FROM lists, unnest(elements) WITH ORDINALITY e(element, place)
WHERE json_type(element) = 'OBJECT'
