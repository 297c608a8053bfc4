-- after: content_recommendations, collaborative_recommendations
SELECT coalesce(c.member_id, k.member_id) AS member_id, coalesce(c.product_id, k.product_id) AS product_id,
       coalesce(c.product_name, k.product_name) AS product_name, coalesce(c.brand, k.brand) AS brand,
       coalesce(c.category, k.category) AS category, coalesce(c.subcategory, k.subcategory) AS subcategory,
       coalesce(c.unit_price, k.unit_price) AS unit_price, coalesce(c.avg_rating, k.avg_rating) AS avg_rating,
       coalesce(c.is_bestseller, k.is_bestseller) AS is_bestseller, coalesce(c.is_trending, k.is_trending) AS is_trending,
       greatest(c.recommendation_score, k.recommendation_score)::DECIMAL(12,2) AS recommendation_score,
       concat_ws(' + ', k.recommendation_type, c.recommendation_type) AS recommendation_types,
       (c.member_id IS NOT NULL)::BIGINT + (k.member_id IS NOT NULL)::BIGINT AS algorithm_count
FROM content_recommendations c
FULL JOIN collaborative_recommendations k ON c.member_id = k.member_id AND c.product_id = k.product_id
