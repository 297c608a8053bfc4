-- after: stg_transactions
SELECT a.product_id, CAST(count(DISTINCT b.product_id) AS BIGINT) AS frequently_bought_together_count
FROM stg_transactions a JOIN stg_transactions b ON a.basket_id = b.basket_id
WHERE a.product_id IS NOT NULL AND b.product_id IS NOT NULL AND a.product_id <> b.product_id
GROUP BY a.product_id
