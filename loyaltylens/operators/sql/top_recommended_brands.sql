-- after: final_recommendations
SELECT brand, CAST(count(*) AS BIGINT) AS recommendation_count, CAST(avg(final_score) AS DOUBLE) AS avg_score
FROM final_recommendations GROUP BY brand
ORDER BY recommendation_count DESC, brand ASC NULLS LAST LIMIT 10
