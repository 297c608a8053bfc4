-- after: final_recommendations
SELECT member_generation, category, CAST(count(*) AS BIGINT) AS recommendation_count,
       CAST(avg(final_score) AS DOUBLE) AS avg_score, CAST(avg(unit_price) AS DOUBLE) AS avg_price,
       CAST(avg(avg_rating) AS DOUBLE) AS avg_rating
FROM final_recommendations GROUP BY member_generation, category
