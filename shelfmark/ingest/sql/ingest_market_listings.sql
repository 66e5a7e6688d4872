WITH listings AS (
    SELECT page_id, listing_no, item, coalesce(item ->> '$.price.value', '0') AS price,
           coalesce(item ->> '$.shippingOptions[0].shippingCost.value', '0') AS shipping
    FROM product_feeds,
         unnest(json_extract(if(json_valid(body), body, NULL), '$.itemSummaries[*]')) WITH ORDINALITY l(item, listing_no)
    WHERE source = 'listings'
)
SELECT page_id, listing_no::INT AS listing_no, item ->> 'itemId' AS listing_id, item ->> 'title' AS title,
       CASE WHEN regexp_full_match(price, '-?[0-9]+(\.[0-9]+)?') THEN price::DOUBLE END AS price_gbp,
       coalesce(try_cast(item ->> '$.seller.feedbackScore' AS BIGINT), 0) AS seller_feedback_score,
       item ->> 'condition' AS item_condition, item ->> '$.categories[0].categoryName' AS category,
       item ->> '$.itemLocation.city' AS item_location, item ->> 'itemCreationDate' AS listing_date,
       item ->> 'itemEndDate' AS end_date, coalesce(try_cast(item ->> 'bidCount' AS BIGINT), 0) AS bids,
       coalesce((item -> 'buyingOptions')::VARCHAR = '["FIXED_PRICE"]', false) AS buy_it_now,
       CASE WHEN regexp_full_match(shipping, '-?[0-9]+(\.[0-9]+)?') THEN shipping::DOUBLE END AS shipping_cost_gbp
FROM listings
