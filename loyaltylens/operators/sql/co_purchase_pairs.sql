SELECT a.product_id, b.product_id AS other_product_id, CAST(count(DISTINCT a.basket_id) AS BIGINT) AS shared_baskets
FROM raw_transactions a JOIN raw_transactions b ON a.basket_id = b.basket_id
WHERE a.basket_id IS NOT NULL AND a.product_id IS NOT NULL AND b.product_id IS NOT NULL
  AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id
