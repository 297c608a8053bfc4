-- after: collaborative_scores
SELECT * FROM (
    SELECT member_id, product_id, product_name, brand, category, subcategory, unit_price, avg_rating, is_bestseller,
           is_trending, similar_members_who_bought, avg_similarity_score, recommendation_score,
           'Collaborative Filtering' AS recommendation_type,
           CAST(rank() OVER (PARTITION BY member_id ORDER BY recommendation_score DESC) AS INTEGER) AS recommendation_rank
    FROM collaborative_scores
) WHERE recommendation_rank <= 20
