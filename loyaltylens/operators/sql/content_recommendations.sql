-- after: product_features, content_match
SELECT s.member_id, s.product_id, product_name, brand, category, subcategory, unit_price, avg_rating, is_bestseller, is_trending,
       skin_concern, health_category, content_score AS recommendation_score, 'Content-Based Filtering' AS recommendation_type,
       CAST(rank() OVER (PARTITION BY member_id ORDER BY content_score DESC) AS INTEGER) AS recommendation_rank
FROM content_match s JOIN product_features USING (product_id)
WHERE content_score >= 40
QUALIFY recommendation_rank <= 20
