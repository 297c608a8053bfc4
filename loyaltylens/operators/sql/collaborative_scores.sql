-- after: similar_member_purchases, product_features
SELECT s.target_member_id AS member_id, s.product_id, s.similar_members_who_bought, s.avg_similarity_score,
       p.product_name, p.brand, p.category, p.subcategory, p.unit_price, p.avg_rating, p.is_bestseller, p.is_trending,
       CAST(round(CAST(s.similar_members_who_bought AS DECIMAL(20,0)) * 5 + s.avg_similarity_score * 0.5
                  + p.avg_rating * 10 + (CASE WHEN p.is_bestseller THEN 20 ELSE 0 END)
                  + (CASE WHEN p.is_trending THEN 15 ELSE 0 END), 2) AS DECIMAL(12,2)) AS recommendation_score
FROM similar_member_purchases s JOIN product_features p ON p.product_id = s.product_id
