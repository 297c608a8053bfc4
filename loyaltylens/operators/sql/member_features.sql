-- after: stg_members, member_stats, category_affinity, brand_affinity
SELECT m.member_id, m.generation, m.gender, m.state, m.membership_tier, m.skin_type, m.hair_type, m.health_interests,
       m.price_sensitivity, m.preferred_channel, m.has_children, m.pregnancy_stage,
       s.unique_products_purchased, s.unique_categories, s.unique_brands, s.total_purchases, s.total_spend,
       s.avg_basket_value, s.first_ever_purchase, s.last_ever_purchase,
       CAST(datediff('day', s.last_ever_purchase, DATE '2024-02-01') AS INTEGER) AS recency_days,
       c.top_category_1, c.top_category_1_spend, c.top_category_2, c.top_category_3,
       b.top_brand_1, b.top_brand_1_spend, b.top_brand_2, b.top_brand_3
FROM stg_members m
LEFT JOIN member_stats s ON s.member_id = m.member_id
LEFT JOIN (
    SELECT member_id,
           max(CASE WHEN slot = 1 THEN category END) AS top_category_1,
           max(CASE WHEN slot = 1 THEN category_spend END) AS top_category_1_spend,
           max(CASE WHEN slot = 2 THEN category END) AS top_category_2,
           max(CASE WHEN slot = 3 THEN category END) AS top_category_3
    FROM (SELECT member_id, category, category_spend,
                 row_number() OVER (PARTITION BY member_id ORDER BY category_spend DESC NULLS LAST, category ASC NULLS LAST) AS slot
          FROM category_affinity)
    GROUP BY member_id
) c ON c.member_id = m.member_id
LEFT JOIN (
    SELECT member_id,
           max(CASE WHEN slot = 1 THEN brand END) AS top_brand_1,
           max(CASE WHEN slot = 1 THEN brand_spend END) AS top_brand_1_spend,
           max(CASE WHEN slot = 2 THEN brand END) AS top_brand_2,
           max(CASE WHEN slot = 3 THEN brand END) AS top_brand_3
    FROM (SELECT member_id, brand, brand_spend,
                 row_number() OVER (PARTITION BY member_id ORDER BY brand_spend DESC NULLS LAST, brand ASC NULLS LAST) AS slot
          FROM brand_affinity)
    GROUP BY member_id
) b ON b.member_id = m.member_id
