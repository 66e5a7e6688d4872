WITH described(source_system, product_id, title, brand, category, ingredients_text, seen_at) AS (
    SELECT 'catalog', product_id, product_name, brands, categories, ingredients_text, landed_at
    FROM {{ingest_catalog_products}} JOIN product_feeds USING (page_id)
    UNION ALL
    SELECT 'shop', product_id::VARCHAR, title, vendor, product_type, NULL, landed_at
    FROM {{ingest_shop_variants}} JOIN product_feeds USING (page_id)
    UNION ALL
    SELECT 'extract', stock_code, description, NULL, NULL, NULL, ingested_at FROM {{ingest_retail_extract}}
), category_rules(rule_no, pattern, name) AS (
    VALUES (1, 'SKIN|MOISTUR|SERUM|TONER|CLEANSER', 'Skincare'), (2, 'HAIR|SHAMPOO|CONDITIONER|DYE', 'Haircare'),
           (3, 'BATH|SHOWER|SOAP|BODY WASH', 'Bath & Body'), (4, 'FRAGRANCE|PERFUME|EAU DE', 'Fragrance'),
           (5, 'VITAMIN|SUPPLEMENT|MINERAL', 'Vitamins & Supplements'), (6, 'ORAL|TOOTH|DENTAL|MOUTHWASH', 'Oral Care'),
           (7, 'SUN|SPF', 'Sun Care'), (8, 'MAKEUP|MASCARA|LIPSTICK|FOUNDATION', 'Colour Cosmetics')
)
SELECT md5(source_system || '-' || product_id) AS product_key, product_id, source_system,
       upper(replace(trim(regexp_replace(title, '[ \t\n\v\f\r]+', ' ', 'g'), ' '), 'ß', 'ss')) AS title_clean,
       coalesce(upper(replace(trim(brand, ' '), 'ß', 'ss')), 'UNKNOWN') AS brand_normalised,
       coalesce(string_split(category, ',')[1], 'Uncategorised') AS category_l1_raw,
       coalesce((SELECT arg_min(name, rule_no) FROM category_rules WHERE regexp_matches(upper(category), pattern)),
                'General Health & Beauty') AS category_l1,
       ingredients_text, min(seen_at) OVER (PARTITION BY source_system, product_id)::DATE AS first_seen_date
FROM described
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source_system, product_id ORDER BY title_clean, brand, category) = 1
