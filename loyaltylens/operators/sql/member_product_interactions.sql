-- after: stg_transactions
SELECT member_id, product_id, 'purchase' AS interaction_type, CAST(count(*) AS BIGINT) AS interaction_count,
       max(transaction_date) AS last_interaction_date
FROM stg_transactions GROUP BY member_id, product_id
UNION ALL
SELECT member_id, product_id, 'view', CAST(count(*) AS BIGINT), max(CAST(view_timestamp AS DATE))
FROM raw_product_views WHERE member_id IS NOT NULL AND product_id IS NOT NULL GROUP BY member_id, product_id
UNION ALL
SELECT member_id, product_id, 'review', CAST(count(*) AS BIGINT), max(review_date)
FROM raw_product_reviews GROUP BY member_id, product_id
