-- after: member_features
SELECT CASE WHEN recency_days IS NULL THEN 'None' WHEN recency_days > 365 THEN '366+' WHEN recency_days > 180 THEN '181-365'
            WHEN recency_days > 90 THEN '91-180' WHEN recency_days > 30 THEN '31-90' ELSE '0-30' END AS recency_band,
       membership_tier, count(*) AS members, sum(total_spend)::DECIMAL(20,2) AS total_spend
FROM member_features
GROUP BY ALL
