WITH asked AS (
    SELECT *, regexp_extract_all(lower(search_query), '[\p{L}\p{M}\p{Nd}]+') AS words
    FROM (SELECT DISTINCT * FROM raw_member_interactions)
),
catalog AS (
    SELECT regexp_extract_all(lower(concat_ws(' ', product_name, brand, category, subcategory, health_category, skin_concern,
                                              ingredient_highlights)), '[\p{L}\p{M}\p{Nd}]+') AS words
    FROM raw_products
),
searches AS (
    SELECT words, count(*) AS searches, count(DISTINCT member_id) AS members, count(*) FILTER (clicked) AS clicks,
           count(*) FILTER (converted) AS conversions
    FROM asked WHERE len(words) > 0 GROUP BY words
)
SELECT array_to_string(words, ' ') AS search_text, searches, members, clicks, conversions,
       (SELECT count(*) FROM catalog c WHERE list_has_all(c.words, s.words)) AS matching_products
FROM searches s
