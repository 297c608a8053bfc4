-- after: member_product_affinity
SELECT affinity_segment, category, CAST(count(*) AS BIGINT) AS pairs, CAST(count(DISTINCT member_id) AS BIGINT) AS members,
       CAST(avg(affinity_score) AS DOUBLE) AS avg_affinity_score
FROM member_product_affinity GROUP BY affinity_segment, category
