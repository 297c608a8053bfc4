SELECT campaign_id, interaction_type, CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT member_id) AS BIGINT) AS members,
       CAST(count(*) FILTER (WHERE clicked) AS BIGINT) AS clicks, CAST(count(*) FILTER (WHERE converted) AS BIGINT) AS conversions,
       CAST(CAST((20000 * count(*) FILTER (WHERE converted) + count(*)) // (2 * count(*)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2))
           AS conversion_pct
FROM (SELECT DISTINCT * FROM raw_member_interactions WHERE campaign_id IS NOT NULL)
GROUP BY campaign_id, interaction_type
