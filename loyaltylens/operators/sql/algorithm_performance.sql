-- after: final_recommendations
SELECT recommendation_types, CAST(count(*) AS BIGINT) AS count, CAST(avg(final_score) AS DOUBLE) AS avg_score
FROM final_recommendations GROUP BY recommendation_types
