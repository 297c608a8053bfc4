-- Every purchase line next to every contact of its member; a line counts once per campaign and side.
WITH lines AS (SELECT DISTINCT ON (transaction_id) * FROM raw_transactions),
contacts AS (
    SELECT campaign_id, member_id, interaction_timestamp::DATE AS day FROM raw_member_interactions
    WHERE campaign_id IS NOT NULL AND member_id IS NOT NULL AND interaction_timestamp::DATE <= DATE '2024-01-18'
),
hits AS (
    SELECT DISTINCT campaign_id, transaction_id, total_amount, transaction_date >= day AS after
    FROM contacts JOIN lines USING (member_id)
    WHERE transaction_date BETWEEN day - 14 AND day + 13
),
totals AS (
    SELECT campaign_id, count(*) FILTER (NOT after) AS lines_before, sum(total_amount) FILTER (NOT after) AS revenue_before,
           count(*) FILTER (after) AS lines_after, sum(total_amount) FILTER (after) AS revenue_after
    FROM hits GROUP BY campaign_id
)
SELECT campaign_id, members, coalesce(lines_before, 0) AS lines_before,
       coalesce(revenue_before, 0)::DECIMAL(20,2) AS revenue_before, coalesce(lines_after, 0) AS lines_after,
       coalesce(revenue_after, 0)::DECIMAL(20,2) AS revenue_after
FROM (SELECT campaign_id, count(DISTINCT member_id) AS members FROM contacts GROUP BY campaign_id) LEFT JOIN totals USING (campaign_id)
