-- after: member_features
SELECT generation, membership_tier, CAST(count(DISTINCT member_id) AS BIGINT) AS member_count,
       CAST(avg(total_spend) AS DOUBLE) AS avg_total_spend, CAST(avg(total_purchases) AS DOUBLE) AS avg_purchases
FROM member_features GROUP BY generation, membership_tier
