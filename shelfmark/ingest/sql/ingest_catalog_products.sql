SELECT coalesce(nullif(item ->> '_id', ''), 'new-' || page_id || '-' || place) AS product_id,
       page_id, place::INT AS product_no,
       coalesce(item ->> 'product_name', '') AS product_name, coalesce(item ->> 'brands', '') AS brands,
       coalesce(item ->> 'categories', '') AS categories, coalesce(item ->> 'categories_tags', '') AS categories_tags,
       coalesce(item ->> 'ingredients_text', '') AS ingredients_text, coalesce(item ->> 'packaging', '') AS packaging,
       coalesce(item ->> 'countries_tags', '') AS countries_tags, item ->> 'nutriscore_grade' AS nutriscore_grade,
       item ->> 'eco_score_grade' AS eco_score_grade, coalesce(item ->> 'states_tags', '') AS states_tags,
       try_cast(item ->> 'last_modified_t' AS BIGINT) AS last_modified_t
FROM product_feeds,
     unnest(json_extract(if(json_valid(body), body, NULL), '$.products[*]')) WITH ORDINALITY p(item, place)
WHERE source = 'catalog'
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY page_id, place) = 1
