-- Clicks and purchases that were loaded within 30 days, matched by member, product and date.
SELECT DISTINCT interaction_id, transaction_id, interaction_timestamp AS clicked_at, i.member_id, i.product_id, transaction_date,
       (transaction_date - interaction_timestamp::DATE)::INTEGER AS days_to_purchase, total_amount
FROM raw_member_interactions i JOIN raw_transactions t ON t.member_id = i.member_id AND t.product_id = i.product_id
WHERE clicked AND coalesce(quantity, 0) >= 0 AND transaction_date - interaction_timestamp::DATE BETWEEN 0 AND 30
  AND coalesce(i._ingested_at <= interaction_timestamp + INTERVAL 30 DAY, true)
  AND coalesce(t._ingested_at <= transaction_date + INTERVAL 30 DAY, true)
