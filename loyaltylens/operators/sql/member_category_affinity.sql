-- after: member_product_interactions, stg_products, stg_members
SELECT i.member_id, p.category,
       CAST(sum(CASE i.interaction_type WHEN 'purchase' THEN 10 * i.interaction_count
                                        WHEN 'view' THEN i.interaction_count ELSE 0 END) AS BIGINT) AS category_affinity
FROM member_product_interactions i
JOIN stg_products p ON p.product_id = i.product_id
JOIN stg_members m ON m.member_id = i.member_id
GROUP BY i.member_id, p.category
