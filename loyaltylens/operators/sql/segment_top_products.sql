-- after: final_recommendations
SELECT product_id, first(product_name) AS product_name, CAST(count(*) AS BIGINT) AS recommendation_count,
       CAST(avg(final_score) AS DOUBLE) AS avg_score
FROM final_recommendations WHERE member_generation = 'Gen Z'
GROUP BY product_id ORDER BY recommendation_count DESC, product_id ASC LIMIT 10
