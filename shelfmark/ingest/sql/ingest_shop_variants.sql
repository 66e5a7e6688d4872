WITH variants AS (
    SELECT page_id, product_no, variant_no, product, variant,
           coalesce(variant ->> 'price', '0') AS price, variant ->> 'compare_at_price' AS was_price
    FROM product_feeds,
         unnest(json_extract(if(json_valid(body), body, NULL), '$.products[*]')) WITH ORDINALITY p(product, product_no),
         unnest(json_extract(product, '$.variants[*]')) WITH ORDINALITY v(variant, variant_no)
    WHERE source = 'shop'
)
SELECT page_id, product_no::INT AS product_no, variant_no::INT AS variant_no,
       try_cast(product ->> 'id' AS BIGINT) AS product_id,
       product ->> 'title' AS title, product ->> 'vendor' AS vendor, product ->> 'product_type' AS product_type,
       product ->> 'tags' AS tags, product ->> 'created_at' AS created_at, variant ->> 'sku' AS sku,
       CASE WHEN regexp_full_match(price, '-?[0-9]+(\.[0-9]+)?') THEN price::DOUBLE END AS price_gbp,
       CASE WHEN regexp_full_match(was_price, '-?[0-9]+(\.[0-9]+)?') THEN was_price::DOUBLE END AS compare_at_price_gbp,
       try_cast(variant ->> 'inventory_quantity' AS BIGINT) AS inventory_quantity,
       try_cast(variant ->> 'grams' AS BIGINT) AS weight_g, variant ->> 'barcode' AS barcode
FROM variants
