-- after: interaction_scores, member_features, product_features
SELECT s.member_id, s.product_id, s.affinity_score, s.last_interaction, s.interaction_types,
       CAST(datediff('day', s.last_interaction, DATE '2024-02-01') AS INTEGER) AS days_since_interaction,
       CASE WHEN s.affinity_score >= 50 THEN 'High' WHEN s.affinity_score >= 20 THEN 'Medium' ELSE 'Low' END AS affinity_segment,
       m.generation, m.gender, m.skin_type, m.price_sensitivity, m.membership_tier,
       p.category, p.subcategory, p.brand, p.avg_rating AS product_rating, p.is_bestseller, p.is_trending
FROM interaction_scores s
JOIN member_features m ON m.member_id = s.member_id
JOIN product_features p ON p.product_id = s.product_id
WHERE s.affinity_score > 0
