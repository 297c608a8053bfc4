-- after: final_recommendations
SELECT category, CAST(count(*) AS BIGINT) AS recommendation_count
FROM final_recommendations GROUP BY category
ORDER BY recommendation_count DESC, category ASC NULLS LAST LIMIT 10
