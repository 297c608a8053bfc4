-- after: stg_transactions
SELECT DISTINCT member_id, product_id FROM stg_transactions
