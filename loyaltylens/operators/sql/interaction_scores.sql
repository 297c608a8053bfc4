-- after: member_product_interactions
SELECT member_id, product_id,
       CAST(sum(CASE interaction_type WHEN 'purchase' THEN 10 * interaction_count
                                      WHEN 'view' THEN interaction_count
                                      WHEN 'review' THEN 5 * interaction_count ELSE 0 END) AS BIGINT) AS affinity_score,
       max(last_interaction_date) AS last_interaction,
       array_to_string(list_sort(list_distinct(list(interaction_type))), ',') AS interaction_types
FROM member_product_interactions
GROUP BY member_id, product_id
