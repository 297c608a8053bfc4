-- after: member_features
-- Plain all-pairs definition: every ordered pair of different members is scored.
SELECT target_member_id, similar_member_id, similarity_score FROM (
    SELECT a.member_id AS target_member_id, b.member_id AS similar_member_id,
           CAST((CASE WHEN a.generation = b.generation THEN 20 ELSE 0 END)
              + (CASE WHEN a.gender = b.gender THEN 15 ELSE 0 END)
              + (CASE WHEN a.skin_type = b.skin_type THEN 25 ELSE 0 END)
              + (CASE WHEN a.price_sensitivity = b.price_sensitivity THEN 15 ELSE 0 END)
              + (CASE WHEN a.membership_tier = b.membership_tier THEN 10 ELSE 0 END)
              + (CASE WHEN a.health_interests = b.health_interests THEN 15 ELSE 0 END) AS INTEGER) AS similarity_score
    FROM member_features a JOIN member_features b ON a.member_id <> b.member_id
) WHERE similarity_score >= 50
QUALIFY row_number() OVER (PARTITION BY target_member_id ORDER BY similarity_score DESC, similar_member_id ASC) <= 100
