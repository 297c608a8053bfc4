-- after: stg_members, stg_products
WITH days AS (
    SELECT DISTINCT member_id, product_id, transaction_date AS day
    FROM raw_transactions WHERE transaction_date IS NOT NULL AND (quantity >= 0 OR quantity IS NULL)
), gaps AS (
    SELECT member_id, product_id, count(*) AS purchase_days, max(day) AS latest,
           ((2 * (max(day) - min(day)) + count(*) - 1) // (2 * (count(*) - 1)))::INTEGER AS gap
    FROM days GROUP BY ALL HAVING count(*) > 1
)
SELECT member_id, product_id, product_name, purchase_days, latest AS last_purchase_date, gap AS gap_days, latest + gap AS due_date
FROM gaps JOIN stg_members USING (member_id) JOIN stg_products USING (product_id)
