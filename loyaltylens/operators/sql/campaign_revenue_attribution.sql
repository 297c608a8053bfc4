WITH credit AS (
    SELECT t.member_id, t.transaction_date, first(i.campaign_id ORDER BY i.interaction_timestamp DESC, i.campaign_id) AS campaign_id
    FROM (SELECT DISTINCT member_id, transaction_date FROM raw_transactions) t
    JOIN raw_member_interactions i ON i.member_id = t.member_id AND i.clicked AND i.campaign_id IS NOT NULL
     AND t.transaction_date - i.interaction_timestamp::DATE BETWEEN 0 AND 30
    GROUP BY t.member_id, t.transaction_date
)
SELECT c.campaign_id, count(*) AS lines, count(DISTINCT basket_id) AS baskets, count(DISTINCT t.member_id) AS members,
       sum(total_amount)::DECIMAL(20, 2) AS revenue
FROM raw_transactions t LEFT JOIN credit c ON c.member_id = t.member_id AND c.transaction_date = t.transaction_date
GROUP BY c.campaign_id
