-- after: merge_recommendations, member_features
SELECT r.member_id, r.product_id, r.product_name, r.brand, r.category, r.subcategory, r.unit_price, r.avg_rating,
       r.is_bestseller, r.is_trending, r.recommendation_score, r.final_score, r.recommendation_types, r.algorithm_count,
       m.generation AS member_generation, m.gender AS member_gender, m.membership_tier,
       m.skin_type AS member_skin_type, m.price_sensitivity, r.final_rank,
       TIMESTAMP '2024-02-01 00:00:00' AS generated_at
FROM (
    SELECT *, CAST(rank() OVER (PARTITION BY member_id ORDER BY final_score DESC) AS INTEGER) AS final_rank
    FROM (SELECT *, CAST(CASE WHEN algorithm_count > 1 THEN recommendation_score * 1.5 ELSE recommendation_score END
                         AS DECIMAL(13,3)) AS final_score
          FROM merge_recommendations)
) r JOIN member_features m ON m.member_id = r.member_id
WHERE r.final_rank <= 10
ORDER BY r.member_id, r.final_rank
