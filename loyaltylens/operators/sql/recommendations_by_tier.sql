-- after: final_recommendations
SELECT membership_tier, CAST(count(*) AS BIGINT) AS recommendations, CAST(count(DISTINCT member_id) AS BIGINT) AS members
FROM final_recommendations GROUP BY membership_tier
