-- after: similar_members, stg_transactions
-- Mean similarity over joined purchase lines, rounded half up to 6 places.
SELECT s.target_member_id, t.product_id,
       CAST(count(DISTINCT s.similar_member_id) AS BIGINT) AS similar_members_who_bought,
       CAST(CAST((2 * 1000000 * sum(CAST(s.similarity_score AS HUGEINT)) + count(*)) // (2 * count(*)) AS DECIMAL(18,0))
            * 0.000001 AS DECIMAL(10,6)) AS avg_similarity_score
FROM similar_members s JOIN stg_transactions t ON t.member_id = s.similar_member_id
WHERE NOT EXISTS (SELECT 1 FROM stg_transactions o WHERE o.member_id = s.target_member_id AND o.product_id = t.product_id)
GROUP BY s.target_member_id, t.product_id
HAVING count(DISTINCT s.similar_member_id) >= 3
