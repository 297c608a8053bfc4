-- after: stg_transactions, stg_products
WITH bought AS (
    SELECT member_id, product_id, count(*) AS n, sum(total_amount) AS spend, avg(total_amount) AS mean,
           min(transaction_date) AS oldest, max(transaction_date) AS latest
    FROM stg_transactions
    GROUP BY ALL
)
SELECT member_id, product_id, category, subcategory, brand, n::BIGINT AS purchase_count,
       spend::DECIMAL(20,2) AS total_spend, mean::DOUBLE AS avg_spend, oldest AS first_purchase_date,
       latest AS last_purchase_date, (DATE '2024-02-01' - latest)::INTEGER AS days_since_last_purchase
FROM bought JOIN stg_products USING (product_id)
