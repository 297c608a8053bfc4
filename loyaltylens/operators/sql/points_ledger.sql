-- Per member and date, the part of the earned points that lies above all used ones when points are stacked by age.
WITH lines AS (SELECT DISTINCT ON (transaction_id) * FROM raw_transactions WHERE member_id IS NOT NULL),
moves AS (
    SELECT member_id, transaction_date AS day, unnest([points_earned, -points_redeemed]) AS points FROM lines
),
used AS (SELECT member_id, coalesce(-sum(points) FILTER (points < 0), 0) AS used FROM moves GROUP BY member_id),
earned AS (
    SELECT member_id, coalesce(day, DATE '0001-01-01') AS day, sum(points) AS earned FROM moves WHERE points > 0 GROUP BY ALL
),
stacked AS (
    SELECT e.member_id, e.day, e.earned, sum(older.earned) AS top
    FROM earned e JOIN earned older ON older.member_id = e.member_id AND older.day <= e.day
    GROUP BY ALL
)
SELECT member_id, nullif(day, DATE '0001-01-01') AS earned_date, earned::BIGINT AS points_earned,
       (top - greatest(top - earned, used))::BIGINT AS points_open,
       (DATE '2024-02-01' - nullif(day, DATE '0001-01-01'))::INTEGER AS age_days
FROM stacked JOIN used USING (member_id)
WHERE top > used
